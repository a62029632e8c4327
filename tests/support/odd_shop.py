"""A small synthetic shop dataset with deliberately malformed text.

Values are sampled from short lists of edge cases, so ties, duplicates and time gaps at
boundary values are common.
"""

import json
import random
from datetime import datetime, timedelta

IPS = ["192.0.2.1"] * 6 + [
    "192.0.2.2",
    "192.0.2.3",
    "192.0.2.4",
    " 192.0.2.2",
    "::1",
    "",
    None,
]
IDS = [
    "1",
    "2",
    "3",
    "4",
    "5",
    " 2\t",
    "003",
    "+4",
    "-1",
    "0",
    "5.0",
    "0x1A",
    "9" * 19,
    "",
    None,
]
EVENT_TYPES = [
    *["view_product_detail", "add_to_cart_action", "checkout_success"] * 3,
    "select_product_option",
    "select_product_option_quality",
    "product_detail_recommendation_visible",
    "product_detail_recommendation_noticed",
    "product_view_all_recommend_clicked",
    "search",
    "CHECKOUT_SUCCESS",
    "Unknown",
    "",
    None,
]
URLS = [
    "https://www.acme.de/a?b=1",
    "HTTPS://WWW.Acme.DE",
    "https://acme.com.au/a b",
    " \t//acme.fr#top",
    "ht\ntp://acme.local?x=//y",
    "https://dev3.acme.de/",
    "https://www.acme.com./",
    "https://www.acme.de:2096/",
    "https://acme.co.uk.example/",
    'https://a,"b" /',
    "https:// /",
    "content://0@media/x",
    "1http://acme.it/",
    "www.acme.de/a",
    "file:///a",
    "",
    None,
]
PRICES = [
    *["100.00", " 12.5\xa0", "1.25e2", ".5", "7.", "-3", "0"],
    *[
        "1,234.50",
        "1.234,50",
        "1\u202f234,5",
        "1'234.50",
        "12,500",
        "-1.234.567",
        "1,,2",
        "+1,5",
    ],
    *["12d", "NaN", "1e999", "on request", "", None],
]
CURRENCIES = ["€", "€", " €\xa0", "$", "L", "kr", "Qn", "ظ\u200f", "zz", "yy", "", None]
OPTION_LABELS = ["alloy", " Alloy", "STONE", "Größe", "GRÖSSE", " ", None]
EVENT_GAPS_SECONDS = [
    0,
    0,
    1e-6,
    0.5,
    1,
    30,
    59.999999,
    60,
    600,
    1800,
    1800.000001,
    3600,
    86400,
    604800,
]

DUMPED_LINES = [
    '{"_id":{"$oid":"a1"},"time_stamp":{"$date":"2024-03-10T02:30:00.250Z"},"option":""}',
    '{"_id":{"$oid":"a1","x":1},"time_stamp":{"$date":"2024-02-30T00:00:00Z"},"ip":7}',
    '{"_id":{"$oid":5},"time_stamp":{"$date":"2024-01-01T00:00:00+01:00"},"x":{"$oid":"kept"}}',
    '{"_id":12,"time_stamp":"2024-01-05T15:41:16","order_id":7.0,"user_id_db":true}',
    '{"time_stamp":"2024-01-05 15:41:16","order_id":' + "1234567890" * 5 + ',"ip":1e3}',
    '{"time_stamp":"2024-13-05T15:41:16","order_id":-9223372036854775808,"IP":"other"}',
    '{"time_stamp":{"$date":"2024-01-05T15:41:16.123456789Z"}}',
    '{"ip":{"$date":"2024-01-05T00:00:00Z"}}',
    '{"$date":"2024-01-05T15:41:16.000Z","time_stamp":"-","collection":["search"]}',
    '{"option":["",null,[""],{"a":"","option":""},""],"Option":"","cart_products":{"a":""}}',
    '{"cart_products":[{"amount":" 2 ","product_id":"007"},{"amount":1.0},{"amount":-5}]}',
    r'{"cart_products":["{\"amount\":1}",{"price":"=1"}],"option":"[]","ip":"a\":\"b","{":"{"}',
    '{"collection":"true","ip":"1.5","order_id":"{}","email_address":{},"local_time":"[\\"{"}',
    '{"cart_products":[3,"",null,[{"amount":1}]]}',
    '{"cart_products":[{"amount":1,"amount":4,"price":12},{"amount":"x"}],"option":"no list"}',
    '{"ip":"first","ip":"last","a":"","a":[],"b":[],"b":""}',
    ' {\t"a.b" : [ ] , "a" : { "b" : "" }, "" : "" , "malformed": 1, "v": null } ',
    r'{"t":"[] \"\" :\"\", \\","gr\u00f6\u00dfe":"\ud83d\udc8d","größe":1.50,"n":1e400,"u":" "}',
    '{"text":"line\u2028separator","deep":' + "[" * 40 + '""' + "]" * 40 + "}",
    "{}",
    *[
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1}]',
        '{"a":1}}',
        '{"a":1},"b":2',
        '{"a":1},{}',
    ],
    *[
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\t"}',
        r'{"a":"\x"}',
        '{"a":[1}',
    ],
    *[
        '{"cut":',
        '[{"a":1}]',
        '"text"',
        "42",
        "null",
        "cursor lost",
        "\xa0{}",
        "  ",
        "",
        None,
    ],
]

_PADDING_TEXT = "n" * 100
SCRIPTS = [
    'var react_data = {"product_id":1,"name":"A","price":"10.0","extra":{"name":"B"}};',
    'var\nreact_data={\n "name": " Rosé \\u20ac ", "name": "last", "qty": 1.5, "gender": false\n};',
    'window.react_data = {"sku":"S","price":null,"visible_contents":["a", {"b": [1, 2]}]};',
    'var react_data = {"cfg":{"NAME":"x"}};',
    'var react_data = {"a":1}; var react_data = {"price":"11.0","product_id":"2"};',
    'var react_data = {"sku":"a};b"};',
    "var react_data = {'sku':'single'};",
    'var react_data = {"sku":NaN};',
    'var react_data = {"sku":"two"} {"sku":"values"};',
    'push({"product_id": "5", "step": 1}); push({"sku": "P3", "product_id": 5})',
    'track({"product_id":5,"name":"Box"})',
    'var item = {"m": {"v": 2}, "product_id": null, "sku": "P5"};',
    'window.item = {"m": {"v": 2}, "product_id": 3};',
    'app.item = {"attribute_set_id": 21};',
    'app.offer = {"price": "2.0", "sku": "P8"}; app.other = {"sku": "x", "price": 1};',
    f'init({{"sku":"S","note":"{_PADDING_TEXT}"}})',
    f'init({{"a":{{"b":{{"name":"deep","note":"{_PADDING_TEXT}","size":{{"mm":2}}}}}}}})',
    f'init({{"product":"no catalog field","note":"{_PADDING_TEXT}"}})',
    f'init({{"gender":null,"product":"{_PADDING_TEXT}",',
    '"rest":"of the object in the script before"})',
    'init({"sku":"short"})',
    'document.write("<title>inside a script</title><!-- <script>")',
    " ",
    "",
]
SCRIPT_TAGS = [
    *['<script type="text/javascript">%s</script>'] * 3,
    "<SCRIPT defer TYPE = 'text/javascript' id=\"a>b\">%s</ScRiPt >",
    "<script\ntype=text/javascript>%s</script>",
    '<script title="type=text/javascript " data-type=text/javascript>%s</script>',
    '<script type="TEXT/JAVASCRIPT">%s</script>',
    "<script type=text/javascript2>%s</script>",
    "<script>%s</script>",
    '<!-- <script type="text/javascript">%s</script> -->',
]
TITLES = [
    "<title>Ring &amp;amp; Band &#x1F48D;&#233;&apos;</title>",
    '<TITLE lang="a>b">\n&nbsp;two  words\xa0</TITLE>',
    "<title></title><title>second</title>",
    "<!-- <title>hidden</title> --><svg><title>icon</title></svg>",
    "<titles>other</titles>",
    "<p>1 < 2 💍</p>",
]
RECORDS = [
    {
        "product_id": 1,
        "name": ' Ring, "A"\r\nline ',
        "price": "10.0",
        "store_code": "de",
    },
    {
        "product_id": "1",
        "name": "Rosé 💍",
        "price": 12.5,
        "store_code": "US",
        "_id": "own",
    },
    {
        "product_id": 1,
        "name": "",
        "price": " 3 ",
        "store_code": "us",
        "Name": "other case",
    },
    {
        "product_id": 2,
        "price": "11.0",
        "store_code": "hn",
        "visible_contents": ["a", "é"],
    },
    {
        "product_id": 2,
        "price": "0",
        "store_code": "de",
        "min_price_format": "1 €\\",
        "a.`b": {},
    },
    {"product_id": 2, "price": "5", "store_code": 12, "visible_contents": [], "": None},
    {
        "product_id": 2,
        "price": "7",
        "store_code": "12",
        "_metadata": {"at": 1704351269.792},
    },
    {"product_id": None, "name": "no id", "price": "1", "store_code": "de"},
    {"product_id": "3", "status": "not_found"},
    {"product_id": " 3", "status": "no_react_data", "page_title": "#1\n"},
    {"product_id": ""},
    {},
]
BAD_FILES = [
    '{"product_id": 9',
    "",
    '"moved"',
    "[]",
    '[{"a":1}, 2]',
    '[{"a":1}, null]',
    '["{}"]',
]


def generate_edge_case_tables(seed=1):
    """Generate every raw table as a list of rows, keyed by table name."""
    rng = random.Random(seed)
    hosts = ["www.acme.de", "acme.de", "www.acme.shop.test"]
    pairs = [
        (host, str(n)) for host in [*hosts, "closed.acme.test"] for n in range(1, 25)
    ]
    return {
        "shop_events": _generate_events(rng),
        "event_documents": _generate_dump_lines(rng),
        "ip_locations": [
            *[("192.0.2.1", "DE", "Germany", "Berlin", "Berlin")] * 2,
            ("192.0.2.2", " GB", "United Kingdom", "England", "\xa0London\t"),
            ("192.0.2.3", "HN", "Honduras", "Cortes", "Choloma"),
            ("192.0.2.3", "hn", "Honduras", "aCortes", "Cholom"),
            ("192.0.2.3", "AL", "Albania", "Tirana", "Tirana"),
            ("192.0.2.4", "DE", "Germany", " - ", "Berlin"),
            ("::1", None, "Germany", "Berlin", "Berlin"),
            ("", "NA", "Namibia", "Khomas", "Windhoek"),
            (None, "FR", "France", "Paris", "Paris"),
        ],
        "raw_products": _generate_products(rng),
        "exchange_rates": [
            ("United States", "US", "$", "dollar", 1.0),
            *[("Germany", "DE", "€", "euro", 1.125)] * 2,
            ("France", "FR", "€", "euro", None),
            ("Honduras", "HN", "L", "lempira", 0.0625),
            ('Isles, "Upper"\n', "AL", "L", " lek ", 0.015625),
            (None, None, "kr", "", 0.125),
            ("Namibia", "NA", "kr", "crown\\", 0.25),
            ("Nowhere", "12", "ظ\u200f", "tiny", 6.4e-07),
            ("Nowhere", "ZD", "Qn", "unrated", None),
            ("Nowhere", "NIL", None, None, 0.5),
            (None, None, None, None, None),
        ],
        "crawl_hosts": [(host,) for host in hosts],
        "crawl_product_ids": [
            (str(n),) for n in [*range(1, 21), 1, "5.0", " 7", "a/%s", ""]
        ],
        "crawl_ledger": [
            (
                entry_id,
                *rng.choice(pairs),
                rng.choice(["success", "failed", "error"]),
                written_at,
            )
            for entry_id in rng.sample(range(1000), 60)
            for written_at in [
                rng.choice([None, datetime(2024, 3, 10, 2, entry_id % 60)])
            ]
        ],
        "page_responses": _generate_responses(rng, pairs),
        "page_files": _generate_page_files(rng, pairs),
    }


def _generate_events(chance):
    choice = chance.choice
    event_time = datetime(2023, 12, 25, 23)
    rows = []
    for index in range(900):
        if index % 30 == 0:
            gaps = choice(
                [
                    EVENT_GAPS_SECONDS,
                    EVENT_GAPS_SECONDS[:12],
                    EVENT_GAPS_SECONDS[:8],
                    EVENT_GAPS_SECONDS[:5],
                ]
            )
            ips = choice([IPS, IPS[:1], IPS[6:8]])
        event_time += timedelta(seconds=choice(gaps))
        user_id = chance.randrange(1, 60)
        emails = [f"u{user_id}@example.com"] * 9 + [
            f" U{user_id + 1}@example.com",
            "",
            None,
        ]
        rows.append(
            {
                "_id": f"{choice(['65b', '65c'])}{chance.getrandbits(84):021x}",
                "collection": choice(EVENT_TYPES),
                "time_stamp": choice(
                    [event_time] * 30 + [None, datetime(2024, 3, 10, 2, 30)]
                ),
                "local_time": choice(["noon", "night", None]),
                "ip": choice(ips),
                "user_id_db": choice([str(user_id)] * 8 + IDS),
                "email_address": choice(emails),
                "order_id": choice(IDS),
                "current_url": choice(URLS),
                "product_id": choice(IDS),
                "viewing_product_id": choice(["6", "07", " ", "", None]),
                "cart_products": _generate_nullable_list(chance, _generate_cart_item),
                "option": _generate_nullable_list(chance, _generate_option),
            }
        )
    rows += chance.choices(rows, k=100)
    chance.shuffle(rows)
    return rows


def _generate_nullable_list(chance, item_factory):
    items = [
        chance.choice([item_factory(chance)] * 9 + [None])
        for _ in range(chance.randrange(6))
    ]
    return chance.choice([items] * 9 + [None])


def _generate_cart_item(chance):
    return {
        "product_id": chance.choice([*range(-1, 12), 1, 2, 3, 4, None]),
        "amount": chance.choice([1, 1, 2, 3, 0, -1, None]),
        "price": chance.choice(PRICES),
        "currency": chance.choice(CURRENCIES),
    }


def _generate_option(chance):
    return {
        "option_label": chance.choice(OPTION_LABELS),
        "value_label": chance.choice(OPTION_LABELS),
    }


def _generate_products(chance):
    words = ["Ring", "RING", "gold", "Rosé", "ROSÉ", "&", "ruby", "II", "band"]

    def generate_name():
        name = chance.choice([" ", "\xa0\n"]).join(
            chance.sample(words, chance.randrange(1, 9))
        )
        return chance.choice([name] * 8 + ["Unknown", " - ", "\t", None])

    return [
        {
            "product_id": chance.choice([*range(10), None]) if index < 20 else index,
            "name": generate_name(),
            "category_name": chance.choice(["Rings", " rings", "Chains", "", None]),
            "collection": chance.choice(["classic", "\u2003"]),
            "gender": chance.choice(["women", "men ", "false", "False", "", None]),
        }
        for index in range(70)
    ]


def _generate_dump_lines(chance):
    orders = [
        {
            "collection": "checkout_success",
            "time_stamp": chance.choice([{"$date": f"2024-01-0{day}T23:59:59Z"}, ""]),
            "ip": chance.choice(IPS),
            "order_id": chance.choice([day, str(day), "x"]),
            "cart_products": _generate_nullable_list(chance, _generate_cart_item) or "",
        }
        for day in [1, 2, 3] * 8
    ]
    lines = (
        DUMPED_LINES * 2 + [json.dumps(order) for order in orders] + ["a\rb\r\nc\r"] * 4
    )
    file_names = [
        "summary_1.jsonl",
        "summary.jsonl",
        "Summary_2.jsonl",
        "summary_3.jsonl.tmp",
    ]
    return [
        (index * 3, file_names[index % 4], line) for index, line in enumerate(lines)
    ]


def _generate_responses(chance, pairs):
    def generate_html():
        start = chance.randrange(len(SCRIPTS))
        scripts = SCRIPTS[start : start + chance.randrange(3)]
        parts = [chance.choice(SCRIPT_TAGS) % script for script in scripts]
        parts.insert(chance.randrange(3), chance.choice(TITLES))
        suffix = chance.choice(["", "", f'<script type="text/javascript">{SCRIPTS[0]}'])
        return chance.choice(["".join(parts) + suffix] * 19 + [None])

    def generate_attempt():
        return chance.randrange(-1, 7), chance.choice(
            [200] * 9 + [404, 403, 429, 503, 500, None]
        )

    fetched_at = datetime(2024, 3, 1)
    return [
        (n, *chance.choice(pairs), *generate_attempt(), fetched_at, generate_html())
        for n in chance.sample(range(5000), 500)
    ] + [(5000, "late.acme.test", "1", 5, 200, fetched_at, "")]


def _generate_page_files(chance, pairs):
    def generate_file_text():
        content = chance.choice(
            [chance.choice(RECORDS)] * 4 + [chance.sample(RECORDS, 3)]
        )
        valid_json = json.dumps(content, indent=2, ensure_ascii=chance.random() < 0.5)
        return chance.choice([valid_json] * 5 + [chance.choice(BAD_FILES)])

    suffixes = [".json"] * 8 + [".JSON", ".json.bak"]
    saved_pairs = chance.sample(pairs, 80)
    return [
        (f"{host}_{n}{chance.choice(suffixes)}", generate_file_text())
        for host, n in saved_pairs
    ]
