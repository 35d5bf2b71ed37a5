"""Small tables of edge-case rows. All posts, names and malformed files are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta

from aisleseat.sources.tables import LABELLED_POSTS, ORDER_LINES

TEXTS = [
    None,
    "",
    "   ",
    "is it on?",
    "@Aero great crew great flight",
    "Lovely flight, with GREAT seats",
    "didn't board, café closed",
    "cafe\u0301 CAFÉ größe рейс 行李丢失 航班 𝒜𝒷𝒸𝒹 𝒜𝒷",
    "late\u00a0flight late\tflight\x0blost\x0cbags\r\nagain",
    'she said "never again", then left\\',
    "snake_case 1234 ab12cd late late late",
    "😡😡😡😡 awful delay",
    "delay " * 3000 + "finale",
]
LABELS = ["negative"] * 6 + ["neutral", "positive"] * 3
LABELS += [
    None,
    "",
    "Positive",
    " negative",
    "very positive",
    "3",
    "NaN",
    "1e999",
    "positived",
]
AIRLINES = ["Aero", "Aero", "AeroMax", "aero", "Blue", "Blue ", "Aero / Blue"]
AIRLINES += ["(A.*%_)", "Éclair", None]
GOLD_LABELS = ["negative", "neutral", "positive", "mixed", None]
TIMES = [
    "2025-01-05 23:30:00 -0800",
    "2025-01-06 00:30:00 +0530",
    "2025-01-13 12:00:00 +0000",
    "2025-01-31 22:00:00 -0500",
    "2025-02-28 09:00:00 +0100",
    "2025-03-09 02:30:00 -0000",
    "2025-02-30 10:00:00 +0000",
    "2025-02-03 14:05:09 +01:00",
    "2025-02-03 14:05:09 -0800\n",
    "2/3/25 14:05",
    None,
]
CONFIDENCES = [1.0, 1.0, 1.0, 0.75, 0.5, 0.5, 0.3333, 0.0, None, float("inf")]
REASONS = ["Delay", "Delay", "Baggage", "Unstated", "delay", None, None]

POST_HEADER = ",".join(LABELLED_POSTS.names)
ORDER_HEADER = ",".join(ORDER_LINES.names)


def _make_posts(rng, count):
    return [
        {
            "tweet_id": 7 if rng.random() < 1 / 3 else rng.randrange(150),
            "airline_sentiment": rng.choice(LABELS),
            "airline_sentiment_confidence": rng.choice(CONFIDENCES),
            "negativereason": rng.choice(REASONS),
            "airline": rng.choice(AIRLINES),
            "airline_sentiment_gold": rng.choice(GOLD_LABELS),
            "name": rng.choice(["ada", "bo", "cy", None]),
            "negativereason_gold": rng.choice(REASONS),
            "retweet_count": rng.choice([0, 0, 3, None]),
            "text": rng.choice(TEXTS),
            "tweet_created": rng.choice(TIMES),
        }
        for _ in range(count)
    ]


def _make_incoming_posts(rng):
    start = datetime(2025, 3, 9, 2, 30)
    delays = [
        timedelta(0),
        timedelta(seconds=1.9),
        timedelta(hours=24),
        timedelta(days=9),
    ]
    delays += [timedelta(hours=24, microseconds=1), timedelta(hours=-3)]
    times = ["2025-03-09 02:30:00 +0000"] * 3 + [
        "2025-03-09 20:00:00 -0800",
        "3/9/25 2:30",
        None,
    ]
    rows = [
        {
            **post,
            "tweet_created": rng.choice(times),
            "received_at": start + rng.choice(delays),
        }
        for post in _make_posts(rng, 200)
    ]
    return rows + rng.sample(rows, 40)


def _make_order_lines(rng):
    """Generate lines for exactly 1,000 orders, so itemset support can equal a threshold."""
    baskets = {order: [] for order in range(1000)}
    for order, products in baskets.items():
        products += [10] * (rng.random() < 0.5) + [
            rng.choice([None, 2, 9, 100, -4, 2**40])
        ]
        products += [rng.randrange(1000, 1600) for _ in range(rng.randrange(3))]
        products += [30, 31, 32][: rng.randrange(1, 4)] if order % 25 == 0 else []
    for edge in range(8):
        for order in range(edge * 5 + 1, edge * 5 + 6):
            baskets[order] += [500 + edge * 5 % 9, 500 + (edge + 1) * 5 % 9]
    baskets[999] += list(range(1000, 1400)) * 4 + [10, 30, 31, 32]
    lines = [
        {
            "order_id": order,
            "product_id": product,
            "add_to_cart_order": pos,
            "reordered": order % 2,
        }
        for order, products in baskets.items()
        for pos, product in enumerate(products, start=1)
    ]
    lines += rng.sample(lines, 100)
    rng.shuffle(lines)
    return lines


def _make_order_headers(rng):
    """Generate headers with unmatched order IDs on both join sides and no February orders."""
    times = [
        datetime(2024, 12, 31, 23, 59, 59),
        datetime(2025, 1, 1),
        datetime(2025, 3, 9, 2, 30),
    ]
    return [
        {
            "order_id": order,
            "user_id": rng.choice([None, 1, rng.randrange(300)]),
            "placed_at": rng.choice(times),
        }
        for order in range(20, 1020)
    ]


def _make_catalog(rng):
    return [
        {
            "product_id": product,
            "product_name": rng.choice(["Bag", 'Tea, "green"', "Crème"]),
            "aisle": rng.choice(["tea", "Tea", "épices", "a|b", None]),
            "category": rng.choice(["drinks", "home", None]),
        }
        for product in [10, 2, 9, 30, 32, *range(1000, 1300)]
    ]


def _as_csv(posts, **dialect):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, LABELLED_POSTS.names, **dialect)
    writer.writeheader()
    writer.writerows(posts)
    return buffer.getvalue()


def _make_post_files(rng):
    def make_record(tweet_id="200", confidence="1.0", retweets="0", text="fine"):
        return f"{tweet_id},neutral,{confidence},,,Aero,,ada,,{retweets},{text},,,,"

    edge_cases = [
        make_record(tweet_id=""),
        make_record(tweet_id="-1"),
        make_record(tweet_id=" 1"),
        make_record(tweet_id="١٢"),
        make_record(tweet_id='"12\n"'),
        make_record(tweet_id=str(2**63)),
        make_record(
            tweet_id=str(2**63 - 1), retweets=str(2**31 - 1), confidence="+1.5E-3"
        ),
        make_record(tweet_id='"0000000000000000000000201"', text='""'),
        make_record(retweets=str(2**31)),
        make_record(confidence="NaN"),
        make_record(confidence="1d"),
        make_record(text='"a\n\n""b"",\r\nc\\"'),
        make_record(text=" lone\rreturn "),
        make_record(text='""""'),
        "",
        '""',
        "1,2",
        make_record() + ",extra",
        POST_HEADER,
        make_record(text='"cut off, in the\nmiddle'),
    ]
    clean_csv = _as_csv(_make_posts(rng, 30), lineterminator="\n")
    csv_texts = [
        clean_csv,
        clean_csv,
        _as_csv(_make_posts(rng, 30), lineterminator="\r\n", quoting=csv.QUOTE_ALL),
        "\n\r\n" + "\n".join([POST_HEADER, *edge_cases]),
        clean_csv.replace(",text,", ",body,", 1),
        'a,,"c,""d",e\n1,2147483648,+5,1e3\n-2147483648,7,9223372036854775808,x\n1,2\n',
        '"unclosed,header\n1,2',
        POST_HEADER,
        "",
        "",
        "\n\n",
    ]
    return _make_landed_files(csv_texts)


def _make_order_files(rng):
    lines = [
        f"{rng.randrange(950, 1100)},{rng.choice([10, 77, 78, ''])},1,0"
        for _ in range(200)
    ]
    edge_cases = [
        "",
        "5",
        "5,6,7,8,9",
        ",1,1,1",
        "5,x,1,1",
        "5, 1,1,1",
        "-5,1,1,1",
        "2000,,,",
    ]
    edge_cases += ['"5",1,1,1']
    edge_cases += [
        f"{2**63},1,1,1",
        f"5,1,{2**31},1",
        f"{2**63 - 1},007,{2**31 - 1},",
        ORDER_HEADER,
    ]
    csv_texts = [
        "\n".join([ORDER_HEADER, *lines[:100]]) + "\n",
        "\r\n".join([ORDER_HEADER, *lines[100:], *edge_cases, "6,1,1,1\r"]),
        "\n".join([ORDER_HEADER, *lines[50:150]]),
        "\n".join([ORDER_HEADER, *lines[:100]]) + "\n",
        "order_id,sku,add_to_cart_order,reordered\n1,2,3,4\n",
        f"\n{ORDER_HEADER}\n1,2,3,4",
        ORDER_HEADER,
        "",
    ]
    return _make_landed_files(csv_texts)


def _make_landed_files(csv_texts):
    """Build file records with duplicate names and landing times that tie and are not in ID order."""
    return [
        {
            "file_id": file_id,
            "file_name": f"export_{file_id % 3}.csv",
            "landed_at": datetime(2025, 4, 2 - file_id // 2 % 2),
            "csv_text": text,
        }
        for file_id, text in enumerate(csv_texts)
    ]


def _make_tables():
    rng = random.Random(1)
    unrated_post = {"tweet_id": 300, "airline": "Unrated", "text": "quiet flight"}
    return {
        "airline_posts": [*_make_posts(rng, 400), unrated_post],
        "incoming_posts": _make_incoming_posts(rng),
        "order_lines": _make_order_lines(rng),
        "order_headers": _make_order_headers(rng),
        "product_catalog": _make_catalog(rng),
        "post_files": _make_post_files(rng),
        "order_files": _make_order_files(rng),
    }


EDGE_CASE_TABLES = _make_tables()
