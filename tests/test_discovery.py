"""Tests for host and product ID discovery."""

from shopmill.plans.discovery import hosts, product_ids, queries, sql, steps
from tests.support.compare import assert_matches_sql, assert_rows, parametrize_queries
from tests.support.tables import make_event, make_dataframe, read_part_file_lines


@parametrize_queries(
    (queries.discover_hosts, sql.DISTINCT_HOSTS),
    (queries.storefront_hosts, sql.NUMBERED_STOREFRONTS),
    (queries.product_id_shards, sql.DISCOVERED_ID_SHARDS),
    (queries.merge_new_hosts, sql.MERGED_HOSTS),
)
def test_query_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), data_dir, expected)


@parametrize_queries(
    (steps.product_event_ids, sql.PRODUCT_EVENT_IDS),
    (steps.named_products, sql.REFERENCED_PRODUCTS),
    (steps.seen_product_ids, sql.DISTINCT_PRODUCT_IDS),
    (steps.listed_id_shards, sql.LISTED_ID_SHARDS),
    (steps.saved_shard_sizes, sql.SHARD_SIZES),
    (steps.host_events, sql.HOST_EVENTS),
    (steps.event_hosts, sql.EVENT_HOSTS),
    (steps.seen_storefronts, sql.DISTINCT_STOREFRONTS),
    (steps.sorted_hosts, sql.DISTINCT_HOSTS),
    (steps.unlisted_hosts, sql.UNLISTED_HOSTS),
    (steps.all_hosts, sql.ALL_HOSTS),
    (steps.extended_host_list, sql.EXTENDED_HOST_LIST),
)
def test_step_matches_sql(spark, odd_dir, query, expected):
    assert_matches_sql(query(spark, odd_dir), odd_dir, expected)


def test_hosts_are_sorted_by_code_point(spark, sample_dir):
    domains = [domain for (domain,) in steps.sorted_hosts(spark, sample_dir).collect()]
    assert len(domains) > 10 and domains == sorted(domains)


def test_save_distinct_hosts_overwrites_output_and_reports_counts(spark, tmp_path):
    def make_view_events(*urls):
        rows = [make_event("view_product_detail", current_url=url) for url in urls]
        return make_dataframe(spark, "shop_events", rows)

    hosts.save_distinct_hosts(make_view_events("//old.test"), str(tmp_path))
    report = hosts.save_distinct_hosts(
        make_view_events("//a.test/1", "//a.test/2", "/path", None), str(tmp_path)
    )
    assert report == hosts.HostReport(urls_read=3, hosts_saved=1)
    assert read_part_file_lines(tmp_path) == [["domain", "a.test"]]


def test_save_storefronts_filters_by_custom_brand_and_sorts(spark, tmp_path):
    host_rows = [
        ("www.a.b.fr",),
        ("a.b.de",),
        ("axb.de",),
        ("A.B.de",),
        ("acme.de",),
        ("a.b.de",),
    ]
    hosts.save_storefronts(
        make_dataframe(spark, "crawl_hosts", host_rows), str(tmp_path), brand="a.b"
    )
    saved_hosts = [line for file in read_part_file_lines(tmp_path) for line in file[1:]]
    assert saved_hosts == ["A.B.de", "a.b.de", "www.a.b.fr"]


def test_merge_hosts_is_idempotent(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("domain\nknown.test\n")
    batch_df = make_dataframe(spark, "crawl_hosts", [("known.test",), ("new.test",)])
    assert hosts.merge_hosts(batch_df, str(tmp_path)).filter("is_new").count() == 1
    assert hosts.merge_hosts(batch_df, str(tmp_path)).filter("is_new").count() == 0
    assert_rows(
        hosts.read_hosts(spark, str(tmp_path)), [("known.test",), ("new.test",)]
    )


def test_all_shards_but_the_last_are_full(spark, tmp_path):
    ids_df = spark.range(19_417, numPartitions=5).selectExpr("string(id) AS product_id")
    report = product_ids.save_shards(ids_df, str(tmp_path))
    assert (report.ids, report.shards) == (19_417, 6)
    shards = [
        read_part_file_lines(tmp_path / f"shard={shard_id}") for shard_id in range(1, 7)
    ]
    assert [sum(len(file) - 1 for file in files) for files in shards] == [3_500] * 5 + [
        1_917
    ]
    assert {file[0] for files in shards for file in files} == {"product_id"}
    assert (
        product_ids.read_product_ids(spark, str(tmp_path)).distinct().count() == 19_417
    )

    report = product_ids.save_shards(ids_df.limit(0), str(tmp_path))
    assert (report.ids, report.shards, read_part_file_lines(tmp_path)) == (0, 0, [])
