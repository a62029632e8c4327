"""Event types, as the storefront writes them into the `collection` field of an event."""

PRODUCT_VIEW = "view_product_detail"
OPTION_SELECTED = "select_product_option"
QUALITY_SELECTED = "select_product_option_quality"
CART_ADD = "add_to_cart_action"
RECOMMENDATION_SHOWN = "product_detail_recommendation_visible"
RECOMMENDATION_NOTICED = "product_detail_recommendation_noticed"
RECOMMENDATION_CLICKED = "product_view_all_recommend_clicked"
PAID_ORDER = "checkout_success"
