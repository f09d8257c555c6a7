"""One day of synthetic traffic with hand-computed results for every staging and rating branch."""

from datetime import datetime

from tests.builders import quota, record

AS_OF = datetime(2024, 1, 2)


def _make_call(id: int, un: str, bn: str = "555", hour: int = 10, **overrides) -> dict:
    return record(
        id, un=un, bn=bn, **{"starttime": datetime(2024, 1, 1, hour)} | overrides
    )


def _make_sms(
    id: int, un: str, group: str, segments: int, hour: int = 13, **overrides
) -> dict:
    return _make_call(
        id, un, hour=hour, type=7, tag2=group, duration=segments, **overrides
    )


_LOG = "SRC|10.0.0.1,5060 DST|10.0.0.2,5061"

TABLES = {
    "resourcehandlers": [
        {"id": id, "export_flag": flag} for id, flag in ((1, 1), (2, 0), (8, 1))
    ],
    "un_data": [
        {"phone": "100", "un": "100", "contract": "A77001"},
        {"phone": "200", "un": "900", "contract": "B50002"},
        {"phone": "300", "un": None, "contract": "C"},
    ],
    "quotas": [
        quota("100", "TOTAL", 3),
        quota("100", "MTS", 2),
        quota("100", "OTHER", 1),
        quota("200", "TOTAL", 1),
        quota("200", "OTHER", 5),
        quota("400", "TOTAL", 3),
        quota("500", "TOTAL", 1),
        quota("600", "TOTAL", -2),
        quota("700", "OTHER", 5),
    ],
    "cdr": [
        _make_call(1, "100", "89161234567", duration=65, waitdur=5, tag2="X", log=_LOG),
        _make_call(2, "200", "8121234567", log="no media"),
        _make_call(3, "200", dir=0, duration=3, waitdur=5),
        _make_call(4, "200", "89161234567", dir=None, waitdur=None),
        _make_call(5, "200", type=6, tag2="T6"),
        _make_call(6, "300", dir=0, starttime=AS_OF, handlerid=8, result=None),
        _make_call(7, "100", result=16),
        _make_call(8, "100", handlerid=2),
        _make_call(9, "100", hour=0),
        _make_sms(10, "100", "OTHER", 2, hour=15, bn="89161234567"),
        _make_sms(11, "100", "MTS", 3, hour=14),
        _make_sms(12, "100", "OTHER", 1, dir=0),
        _make_sms(13, "100", "OTHER", 0),
        _make_sms(14, "200", "OTHER", 2),
        _make_sms(15, "400", "TOTAL", 2),
        _make_sms(16, "500", "INTL", 2),
        _make_sms(17, "600", "MTS", 1),
        _make_sms(18, "700", "OTHER", 1),
    ],
}

EXPECTED_FILE_NAME = "cdr_1_15.txt"
EXPECTED_FILE_CONTENT = b"""\
1;s;100;a;9161234567;1;1;20240101100000;60;0;0;0;1;;77;10.0.0.1;5060;10.0.0.2;5061
2;s;900;a;8121234567:::200;1;1;20240101100000;30;0;0;0;1;;50;;;;
3;s;900;a;900:::200;0;1;20240101100000;-2;0;0;0;1;;50;;;;
4;s;900;a;9161234567:::200;;1;20240101100000;;0;0;0;1;;50;;;;
5;s;200;a;555;1;6;20240101100000;30;0;0;0;1;T6;;;;;
6;s;300;a;555;0;1;20240102000000;30;0;0;0;8;;;;;;
10;s;100;a;89161234567;1;7;20240101150000;0;0;0;0;1;O_ON;77;;;;
10;s;100;a;89161234567;1;7;20240101150000;0;0;0;0;1;O_OFF;77;;;;
11;s;100;a;555;1;7;20240101140000;0;0;0;0;1;M_ON;77;;;;
11;s;100;a;555;1;7;20240101140000;0;0;0;0;1;M_ON;77;;;;
11;s;100;a;555;1;7;20240101140000;0;0;0;0;1;M_OFF;77;;;;
12;s;100;a;100;0;7;20240101130000;0;0;0;0;1;T_OFF;77;;;;
14;s;900;a;555:::200;1;7;20240101130000;0;0;0;0;1;O_ON;50;;;;
14;s;900;a;555:::200;1;7;20240101130000;0;0;0;0;1;T_OFF;50;;;;
15;s;400;a;555;1;7;20240101130000;0;0;0;0;1;T_ON;;;;;
15;s;400;a;555;1;7;20240101130000;0;0;0;0;1;T_OFF;;;;;
16;s;500;a;555;1;7;20240101130000;0;0;0;0;1;;;;;;
16;s;500;a;555;1;7;20240101130000;0;0;0;0;1;T_OFF;;;;;
17;s;600;a;555;1;7;20240101130000;0;0;0;0;1;;;;;;
18;s;700;a;555;1;7;20240101130000;0;0;0;0;1;;;;;;
""".replace(b"\n", b"\r\n")

EXPECTED_BALANCES = {
    ("100", "TOTAL"): 0,
    ("100", "MTS"): 0,
    ("100", "OTHER"): 0,
    ("200", "TOTAL"): 0,
    ("200", "OTHER"): 3,
    ("400", "TOTAL"): 0,
    ("500", "TOTAL"): 0,
    ("600", "TOTAL"): -2,
    ("700", "OTHER"): 4,
}
