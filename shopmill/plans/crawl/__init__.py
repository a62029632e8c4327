"""The product page crawl: URL frontier, response processing and the status ledger.

Fetching happens outside Spark. One job lists the pending (host, product id) pairs for the
fetcher, and another converts the fetcher's stored responses into page records.
"""

PAIR_KEYS = ("domain", "product_id")
