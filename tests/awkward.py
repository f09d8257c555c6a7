"""Generators for small, random test tables dense with edge cases. All data is synthetic.

Values are drawn from short lists, so ties, duplicates and boundary values are common. The data is
skewed: one phone, one session, one address and one archive file each account for about a third of
their table's rows.
"""

from datetime import datetime, timedelta
from random import Random

from tests.builders import ago
from tollbook.schemas import BILLED_RECORD

PHONE_NUMBERS = [f"20000000{n:02d}" for n in range(24)]
QUOTA_GROUPS = ["MTS", "OTHER", "TOTAL", "INTL"]
BLANKS = [None, ""]

_HOURS_AGO = [-30, 0, 0.2, 0.4, 1, 1, 2, 2, 2, 23, 24, 25, 32, 48, 72, 90, 114, 200]
_OFFSET_SECONDS = [-1, 0, 0, 0, 1, 2, 3, 5, 6, 299, 300, 301, 600, 602, 3600, 3601]
_ARRIVAL_DELAYS = [
    -600,
    -1,
    0,
    0,
    1,
    30,
    30,
    60,
    60,
    600,
    21_600,
    86_399,
    86_400,
    172_800,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = Random(seed)
    ids = sorted(
        {rng.choice([0, 10**6, 2**62]) + rng.randrange(-40, 700) for _ in range(1_500)}
    )
    records = [_random_record(rng, id) for id in ids]
    records += [row | {"id": row["id"] + 5_000} for row in rng.sample(records, 60)]
    pool = [_random_staged_record(rng, row) for row in rng.sample(records, 450)]
    deleted_ids = {row["id"] for row in pool[:15]}
    grants = [_random_grant(rng, id) for id in rng.sample(range(1_000), 220)]
    export_flags = {1: 1, 2: 1, 3: 0, 4: None, 5: 2, 6: 1, 8: 1}
    prefixes = {
        "2": "MTS",
        "200000001": "INTL",
        "2000000012": None,
        "55": "OTHER",
        "%": "MTS",
    }
    return {
        "cdr": _add_duplicates(
            rng, [row for row in records if row["id"] not in deleted_ids]
        ),
        "cdr_pool": pool,
        "resourcehandlers": [
            {"id": id, "export_flag": flag} for id, flag in export_flags.items()
        ],
        "un_data": _add_duplicates(rng, [_random_subscriber(rng) for _ in range(40)]),
        "quotas": _add_duplicates(rng, _random_quotas(rng)),
        "quota_grants": _add_duplicates(rng, grants),
        "billing_archive": _add_duplicates(
            rng, _random_archive_rows(rng, records, pool)
        ),
        "number_plan": [
            {
                "prefix": prefix,
                "zone_name": group and f"zone {prefix}",
                "group_id": group,
            }
            for prefix, group in prefixes.items()
        ],
        "fraud_labels": [
            {"phone": phone, "is_fraud": rng.choice([0, 0, 0, 1, 1, None, 2])}
            for phone in [*PHONE_NUMBERS[2:], "nobody"]
        ],
    }


def _choose_with_outliers(
    rng: Random, typical: list, outliers: list, outlier_rate: float = 0.1
):
    return rng.choice(outliers if rng.random() < outlier_rate else typical)


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 6) + rows[:1] * 30
    return rng.sample(rows, len(rows))


def _random_phone(rng: Random) -> str | None:
    return _choose_with_outliers(
        rng,
        PHONE_NUMBERS + PHONE_NUMBERS[:1] * 12,
        [*BLANKS, " 1", "я", "😀", "￮"],
        0.06,
    )


def _random_timestamp(rng: Random) -> datetime:
    return ago(hours=rng.choice(_HOURS_AGO), seconds=rng.choice(_OFFSET_SECONDS))


def _random_record(rng: Random, id: int) -> dict:
    start = _random_timestamp(rng)
    record_type = _choose_with_outliers(rng, [1, 1, 1, 7, 7], [2, 6, 6, None])
    called_number = rng.choice(["", "8"]) + rng.choice(
        PHONE_NUMBERS + PHONE_NUMBERS[1:2] * 8
    )
    address = _choose_with_outliers(
        rng, [f"10.0.0.{n}" for n in range(900)], ["pbx.example"], 0.3
    )
    edge_case_logs = [
        "src|a,1",
        "SRC|a DST|b,5",
        "SRC|a\nb,05",
        "SRC|x, SRC|y,7",
        "SRC|a\n,1",
        "SRC|a,٣",
    ]
    return {
        "id": id,
        "sid": _choose_with_outliers(
            rng, [f"s{n}" for n in range(300)], ["hot"] * 6 + BLANKS, 0.4
        ),
        "un": _random_phone(rng),
        "an": _choose_with_outliers(
            rng, PHONE_NUMBERS[:4], [*BLANKS, 'я;"x', "中😀é", " a\x01\x00 "]
        ),
        "bn": _choose_with_outliers(
            rng,
            [called_number],
            [*BLANKS, "555", "8123456789", "1:::", "a:b", "%1"],
            0.15,
        ),
        "dir": _choose_with_outliers(rng, [1, 1, 0], [2, None]),
        "type": record_type,
        "starttime": _choose_with_outliers(
            rng, [start], [None, datetime(2000, 1, 1)], 0.04
        ),
        "duration": _choose_with_outliers(
            rng, [1, 2, 3] if record_type == 7 else [1, 5, 300, 3600], [None, 0, -4, 9]
        ),
        "waitdur": _choose_with_outliers(rng, [0, 0, 1], [None, 7]),
        "ivrdur": rng.choice([None, 0, 4]),
        "recdur": rng.choice([None, 0]),
        "subtype": rng.choice([None, 0, 1]),
        "handlerid": _choose_with_outliers(rng, [1, 1, 2, 8], [3, 4, 5, 77, None]),
        "result": _choose_with_outliers(rng, [1280], [0, 1281, None], 0.3),
        "tag2": _choose_with_outliers(rng, QUOTA_GROUPS, [*BLANKS, "mts"]),
        "log": _choose_with_outliers(
            rng, [f"SRC|{address},5060 DST|h,1"], edge_case_logs + BLANKS, 0.2
        ),
        "loaded_at": start + timedelta(seconds=rng.choice(_ARRIVAL_DELAYS)),
    } | ({"duration": 108_000} if record_type == 1 and rng.random() < 0.01 else {})


def _random_staged_record(rng: Random, source: dict) -> dict:
    bn_with_payer = f"{source['bn']}:::{_random_phone(rng) or ''}"
    return source | {
        "bn": rng.choice([source["bn"], bn_with_payer]),
        "starttime": source["starttime"] or _random_timestamp(rng),
        "handlerid": source["handlerid"] or 1,
        "tag": source["tag2"],
        "region": _choose_with_outliers(rng, ["77", "50"], BLANKS),
        "src_ip": _choose_with_outliers(
            rng, ["10.0.0.1", None], ["a\nb", "a\r", "a "], 0.05
        ),
        "exp": _choose_with_outliers(rng, [0, 0, 0, 1], [2], 0.03),
    }


def _random_subscriber(rng: Random) -> dict:
    return {
        "phone": _choose_with_outliers(rng, PHONE_NUMBERS, BLANKS),
        "un": _choose_with_outliers(
            rng, [*PHONE_NUMBERS, "300", "301"], [*BLANKS, "😀", "￮"], 0.2
        ),
        "contract": rng.choice(["K77-1", "Д50-2", "K1", "K", "K😀1", *BLANKS]),
    }


def _random_tariff_codes(rng: Random) -> dict:
    tariff = rng.choice(["A", "B", "Ц"])
    return {
        "on_limit": _choose_with_outliers(rng, [f"{tariff}_ON"], BLANKS, 0.04),
        "off_limit": _choose_with_outliers(rng, [f"{tariff}_OFF"], [None], 0.02),
    }


def _random_quotas(rng: Random) -> list[dict]:
    keys = [
        (un, group)
        for un in PHONE_NUMBERS[1:] + BLANKS
        for group in [*QUOTA_GROUPS, "", None, "total"]
    ]
    keys = rng.sample(keys, 140) + rng.sample(keys, 8)
    rows = [
        {
            "un": un,
            "group_id": group,
            "balance": _choose_with_outliers(rng, [-3, 0, 1, 2, 5, 9], [None], 0.04),
        }
        | _random_tariff_codes(rng)
        for un, group in keys
    ]
    hot_subscriber = {"un": PHONE_NUMBERS[0], "on_limit": "H_ON", "off_limit": "H_OFF"}
    balances = {"TOTAL": 41, "MTS": 12, "OTHER": -6}
    return rows + [
        hot_subscriber | {"group_id": group, "balance": n}
        for group, n in balances.items()
    ]


def _random_grant(rng: Random, id: int) -> dict:
    return {
        "grant_id": id,
        "un": _random_phone(rng),
        "group_id": _choose_with_outliers(rng, QUOTA_GROUPS, BLANKS, 0.05),
        "granted_at": _choose_with_outliers(
            rng, [_random_timestamp(rng)], [None], 0.03
        ),
        "grant_kind": _choose_with_outliers(
            rng, ["add"] * 5 + ["set"], ["ADD", None], 0.05
        ),
        "amount": _choose_with_outliers(rng, [0, 1, 1, 2, 3], [-1, None], 0.05),
    } | _random_tariff_codes(rng)


def _random_archive_rows(
    rng: Random, records: list[dict], pool: list[dict]
) -> list[dict]:
    # Deliberately corrupted fields, as (position, value) pairs.
    corruptions = [
        (0, ""),
        (0, "+1"),
        (0, "9" * 20),
        (5, "40000"),
        (8, "1,5"),
        (8, "1\n"),
        (8, "-007"),
    ]
    corruptions += [
        (7, time) for time in ("20240230000000", "20240101240000", "20240101000060", "")
    ]
    corruptions += [
        (7, "18991231235959"),
        (7, "2024010100000"),
        (11, " 1"),
        (12, ""),
        (9, "٣"),
    ]
    file_names = ["cdr_0_400.txt"] * 4
    file_names += ["cdr_0_2.txt", "cdr_900_99.txt", "CDR_1_1.txt", "cdr_1_1.txt\n"]
    billed = rng.sample(pool, 150) + [
        _random_staged_record(rng, row) for row in rng.sample(records, 150)
    ]
    files: dict[str, list[str]] = {}
    for row in sorted(billed, key=lambda row: row["id"] + rng.randrange(12)):
        row = row | {"starttime": f"{row['starttime']:%Y%m%d%H%M%S}"}
        fields = [
            "" if row.get(name) is None else str(row[name]) for name in BILLED_RECORD
        ]
        if rng.random() < 0.2:
            position, text = rng.choice(corruptions)
            fields[position] = text
        name = _choose_with_outliers(rng, file_names, [f"cdr_{row['id']}_1.txt"])
        files.setdefault(name, []).extend([";".join(fields)] * rng.choice([1, 1, 2]))
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "line": line,
            "written_at": _random_timestamp(rng),
        }
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
