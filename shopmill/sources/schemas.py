"""Explicit schemas for the raw tables. Schema inference is never used."""

RAW_SCHEMAS = {
    # The typed event log. Rows with the same `_id` are duplicates of one event.
    "shop_events": """
        _id string, collection string, time_stamp timestamp_ntz, local_time string, ip string,
        user_id_db string, email_address string, order_id string, current_url string,
        product_id string, viewing_product_id string,
        cart_products array<struct<product_id long, amount long, price string, currency string>>,
        option array<struct<option_label string, value_label string>>
    """,
    # Text lines dumped from the document store, most of them JSON objects.
    "event_documents": "line_id long, file_name string, line_text string",
    "ip_locations": (
        "ip string, country_short string, country_long string, region string, city string"
    ),
    "raw_products": """
        product_id long, name string, sku string, price string, gold_weight string,
        category_name string, collection string, product_type string, gender string
    """,
    "exchange_rates": """
        country_name string, country_code string, currency_symbol string, currency_name string,
        exchange_rate_to_usd double
    """,
    # The crawl's two input lists, which are combined into (host, product id) pairs.
    "crawl_hosts": "domain string",
    "crawl_product_ids": "product_id string",
    # The full status history of each pair. `entry_id` increases in write order.
    "crawl_ledger": (
        "entry_id long, domain string, product_id string, status string, written_at timestamp_ntz"
    ),
    # HTTP responses from the fetcher. `http_status` is null after a network error.
    "page_responses": """
        response_id long, domain string, product_id string, attempt int, http_status int,
        fetched_at timestamp_ntz, html string
    """,
    # A directory of saved page records, one row per file.
    "page_files": "file_name string, file_text string",
}
