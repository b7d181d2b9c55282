"""Small versions of the modelling tables, populated with edge cases.

All data is synthetic, including the deliberately malformed text.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from counterweight.sources.tables import EXPORT_COLUMNS, FLOWER_MEASURES

LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
MONDAY = datetime(2025, 1, 27, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
CUSTOMER_IDS = range(-20, 380)
HOT_CUSTOMER_ID = 7

EDGE_CASE_FIELDS = [
    "",
    " ",
    "n/a",
    "NULL",
    "NaN",
    "Infinity",
    "-",
    ".",
    "35%",
    '"1,204.50"',
    "未知",
    "３５",
    "1d",
    "0x1p3",
    "1e999",
    "1e",
    "\t4",
    "+.5",
    "5.",
    "-0",
    "1E-3",
    ' "12" ',
    '" 12 "',
    '""',
    '"a""b"',
    '5"',
    '"unclosed, to the end',
    "2147483648",
    "9" * 25,
    "x" * 20_000,
    '"' + "y," * 9_000 + '"',
]


def write(output_dir, rows=None):
    """Write all tables to ``output_dir`` as Parquet, optionally limiting each to ``rows`` rows."""
    for name, table in build_tables().items():
        pq.write_table(table.slice(0, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def build_tables():
    builders = (
        cust_features,
        cust_csv_lines,
        flower_measures,
        wide_lines,
        cust_vectors,
        campaign_contacts,
        campaigns,
        label_updates,
        model_scores,
        customer,
        orders,
    )
    return {
        builder.__name__: builder(random.Random(builder.__name__))
        for builder in builders
    }


def table(rows, **column_types):
    return pa.table(list(zip(*rows)), schema=pa.schema(column_types))


def label(draw):
    return draw.choices([0, 1, 2, None], [75, 14, 3, 8])[0]


def maybe_corrupt(draw, value, replacements=NON_FINITE_VALUES, share=0.04):
    return draw.choice(replacements) if draw.random() < share else value


def sample_customer_id(draw):
    return (
        HOT_CUSTOMER_ID
        if draw.random() < 1 / 3
        else maybe_corrupt(draw, draw.choice(CUSTOMER_IDS), [9_999])
    )


def duplicate_and_shuffle(draw, rows):
    """Return ``rows`` shuffled, with duplicates added and one row making up a third of them."""
    rows = rows + draw.sample(rows, len(rows) // 10) + [rows[3]] * (len(rows) // 2)
    return draw.sample(rows, len(rows))


def cust_features(draw):
    rows = []
    for customer_id in draw.sample(CUSTOMER_IDS, len(CUSTOMER_IDS)):
        features = [
            draw.choice([18, 19]),
            0,
            1,
            False,
            Decimal(0),
            0.0,
            0,
            0.0,
            0,
            0,
            0.0,
            0.0,
        ]
        if customer_id % 3 != HOT_CUSTOMER_ID % 3:
            features = [
                maybe_corrupt(draw, draw.randint(18, 90), [None]),
                draw.randrange(400),
                draw.randint(1, 6),
                maybe_corrupt(draw, draw.random() < 0.5, [None]),
                maybe_corrupt(
                    draw,
                    Decimal(draw.randint(-99_999, 999_999)) / 100,
                    [Decimal("8e10")],
                ),
                maybe_corrupt(draw, draw.uniform(0, 9_000)),
                draw.randrange(50),
                maybe_corrupt(draw, draw.uniform(0, 4_000), [-0.0, 1e-320, 1e15]),
                draw.randrange(90),
                draw.randrange(30),
                maybe_corrupt(draw, draw.random()),
                maybe_corrupt(draw, draw.random()),
            ]
        rows.append([customer_id, *features, label(draw), label(draw)])
    column_types = [
        LONG,
        INT,
        INT,
        INT,
        pa.bool_(),
        pa.decimal128(14, 2),
        DOUBLE,
        LONG,
        DOUBLE,
    ]
    column_types += [INT, INT, pa.float32(), DOUBLE, INT, INT]
    return table(rows, **dict(zip(EXPORT_COLUMNS, column_types)))


def cust_csv_lines(draw):
    def make_line():
        fields = [
            str(64_000_000_000 + draw.randrange(50)),
            str(draw.randint(18, 90)),
            f" +{draw.randrange(9)} ",
        ]
        fields += [
            maybe_corrupt(draw, f"{draw.uniform(0, 99):.1f}", EDGE_CASE_FIELDS)
            for _ in range(10)
        ]
        fields += [
            draw.choices(
                ["0", "1", "1.0", '" 1e0"', "2", "", "yes"], [70, 8, 4, 4, 3, 3, 3]
            )[0],
            "0",
        ]
        malformed_rows = [
            [],
            [" "],
            fields[:5],
            fields[:14],
            [*fields, ""],
            [*fields, '"a, b"'],
        ]
        return ",".join(maybe_corrupt(draw, fields, malformed_rows, 0.12))

    header = ",".join(EXPORT_COLUMNS)
    duplicate_line = "1," + "3," * 12 + "1,1"
    files = {
        "a.csv": [
            header,
            *(make_line() for _ in range(300)),
            duplicate_line,
            duplicate_line,
        ],
        "A.csv": [header.upper(), *(make_line() for _ in range(60))],
        "header only.csv": [header],
        "no header.csv": [None, duplicate_line, make_line()],
    }
    lines = [
        (file_name, line_no, text)
        for file_name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
        if text is not None
    ]
    rows = [(line_id, *line) for line_id, line in enumerate(lines)]
    return table(
        draw.sample(rows, len(rows)),
        line_id=LONG,
        file_name=TEXT,
        line_no=INT,
        line_text=TEXT,
    )


def flower_measures(draw):
    def make_measures():
        if draw.random() < 1 / 3:
            return [5.0, 3.0, 1.5, 0.2]
        return [maybe_corrupt(draw, draw.randint(1, 3) / 2) for _ in FLOWER_MEASURES]

    rows = [[*make_measures(), label(draw)] for _ in range(400)] + [
        [None, math.nan, 1.0, 1.0, 1]
    ] * 2
    return table(rows, **dict.fromkeys(FLOWER_MEASURES, DOUBLE), is_target=INT)


def wide_lines(draw):
    def make_line():
        tokens = [draw.choices(["0", "1", "1.0", "2"], [80, 10, 5, 5])[0]]
        edge_case_tokens = [
            "?",
            "null",
            "NaN",
            "1,5",
            "1e999",
            "1f",
            "2\t",
            "+.5",
            "1E2",
            "3 ",
        ]
        tokens += [
            maybe_corrupt(draw, f"{draw.gauss():.2f}", edge_case_tokens, 0.004)
            for _ in range(54)
        ]
        edge_case_rows = [
            [],
            [" "],
            tokens[:54],
            tokens * 30,
            ["", *tokens, "", ""],
            ["1"] * 55,
        ]
        return " ".join(maybe_corrupt(draw, tokens, edge_case_rows, 0.15))

    return table([(-i, make_line()) for i in range(250)], line_id=LONG, line_text=TEXT)


def cust_vectors(draw):
    def make_embedding():
        values = [maybe_corrupt(draw, draw.gauss(), share=0.002) for _ in range(32)]
        return maybe_corrupt(
            draw,
            values,
            [None, [], values[:16], values * 16, [0.0] * 32, [0.0] * 32],
            0.2,
        )

    class_codes = draw.choices([0, 1, 2, -3, None], [50, 10, 30, 5, 5], k=297)
    rows = [
        (customer_id, code, make_embedding())
        for customer_id, code in enumerate(class_codes)
    ]
    rows += [(297, 5, [1.0] * 32), (298, 5, [2.0] * 32), (299, 6, [3.0] * 32)]
    return table(rows, cust_no=LONG, class_code=INT, embedding=pa.list_(pa.float32()))


def campaign_contacts(draw):
    def make_contact(campaign_id, target):
        contacted_at = (
            MONDAY
            + timedelta(days=draw.randrange(14))
            - draw.choice([0, 1, 10**10]) * ONE_MICROSECOND
        )
        delays = [timedelta(hours=hours) for hours in (-1, 72, 900)] + [
            timedelta(hours=72) + ONE_MICROSECOND
        ]
        features = [10.0, 5.0, 0, 0, 0, 50.0]
        if draw.random() > 1 / 3:
            counts = [
                maybe_corrupt(draw, draw.randrange(9), [None], 0.01) for _ in range(3)
            ]
            features = [
                draw.uniform(5, 99),
                2.5 * draw.randrange(9),
                *counts,
                maybe_corrupt(draw, draw.uniform(0, 99)),
            ]
        logged_at = contacted_at + maybe_corrupt(
            draw, timedelta(minutes=1), delays, 0.2
        )
        customer_id = maybe_corrupt(draw, sample_customer_id(draw), [None])
        return [
            campaign_id,
            customer_id,
            maybe_corrupt(draw, contacted_at, [None]),
            logged_at,
            *features,
            target,
            'a "note"\n',
        ]

    campaign_labels = [
        (draw.choices([1, 2, 3, 99, None], [50, 20, 15, 10, 5])[0], label(draw))
        for _ in range(600)
    ]
    at_threshold = [1] * 3 + [0] * 10
    single_minority = [1] + [0] * 9
    for campaign_id, targets in {
        4: at_threshold,
        5: single_minority,
        6: [1] * 3,
        7: [0] * 3,
    }.items():
        campaign_labels += [(campaign_id, target) for target in targets]
    return table(
        duplicate_and_shuffle(
            draw,
            [[i - 50, *make_contact(*pair)] for i, pair in enumerate(campaign_labels)],
        ),
        contact_id=LONG,
        campaign_id=LONG,
        cust_no=LONG,
        contacted_at=TIMESTAMP_TYPE,
        logged_at=TIMESTAMP_TYPE,
        offer_value=DOUBLE,
        discount_pct=DOUBLE,
        talk_seconds=INT,
        prior_contacts=INT,
        days_since_last=INT,
        engagement=DOUBLE,
        is_target=INT,
        agent_note=TEXT,
    )


def campaigns(draw):
    settings = [
        (5, 0.5),
        (0, 0.0),
        (500, math.nan),
        (None, 50.0),
        (-1, -1.0),
        (1, None),
        (3, 1.0),
        (3, 0.2),
    ]
    rows = [
        (campaign_id, draw.choice(["Spring", " spring", None]), "sms", *setting)
        for campaign_id, setting in enumerate(settings, 1)
    ]
    return table(
        rows,
        campaign_id=LONG,
        title=TEXT,
        channel=TEXT,
        knn=INT,
        sample_fraction=DOUBLE,
    )


def label_updates(draw):
    def make_update():
        day = MONDAY + timedelta(days=10 * draw.randrange(8))
        observed_at = day + draw.choice([0, 0, 1]) * ONE_MICROSECOND
        return (
            sample_customer_id(draw),
            draw.choice([0, 0, 0, 1, 2, None]),
            observed_at,
            MONDAY,
        )

    rows = duplicate_and_shuffle(draw, [(i - 9, *make_update()) for i in range(300)])
    return table(
        rows,
        update_id=LONG,
        cust_no=LONG,
        is_target=INT,
        observed_at=TIMESTAMP_TYPE,
        logged_at=TIMESTAMP_TYPE,
    )


def model_scores(draw):
    def make_score_row():
        arm = draw.choices(["plain", "oversampled", "Plain"], [48, 48, 1])[0]
        score = maybe_corrupt(
            draw,
            round(draw.random(), draw.choice([1, 6])),
            [*NON_FINITE_VALUES, -0.0, 7.0],
            0.08,
        )
        return (
            draw.choice([1, 2]),
            arm,
            sample_customer_id(draw),
            score,
            MONDAY + timedelta(days=10 * draw.randrange(8)),
        )

    rows = [
        (score_id, *make_score_row()) for score_id in draw.sample(range(1_500), 1_500)
    ]
    return table(
        rows,
        score_id=LONG,
        sample_no=INT,
        arm=TEXT,
        cust_no=LONG,
        score=DOUBLE,
        scored_at=TIMESTAMP_TYPE,
    )


def customer(draw):
    rows = [
        (key, maybe_corrupt(draw, draw.uniform(-900, 7_000), share=0.1))
        for key in range(200)
    ]
    return table(rows, c_custkey=LONG, c_acctbal=DOUBLE)


def orders(draw):
    rows = [
        (
            key,
            maybe_corrupt(draw, sample_customer_id(draw), [None]),
            maybe_corrupt(draw, draw.uniform(-50, 900), share=0.2),
        )
        for key in range(500)
    ]
    return table(rows, o_orderkey=LONG, o_custkey=LONG, o_totalprice=DOUBLE)
