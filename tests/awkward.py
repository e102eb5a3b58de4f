"""Small source tables covering edge cases.

All data is synthetic, including the deliberately malformed lines and messages.
"""

import datetime as dt
import json
import math
import random
from functools import cache

from shelfcast.sources.schemas import DEMAND_PANEL
from tests.building import N_WIDE_DAYS, day, make_panel_rows, make_series_ids, week

N_PANEL_DAYS = 540
INT_MAX = 2**31 - 1

# Strings that differ only in case, whitespace or Unicode form, or that need quoting or escaping.
TEXTS = [
    *(
        "a",
        "A",
        "a ",
        " a",
        "",
        "caf\u00e9",
        "cafe\u0301",
        "\uff5e",
        "\U0001f600",
        "d_10",
        "d_2",
    ),
    *(
        'say "hi", twice',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "#hash",
        "NaN",
        "null",
        '""',
    ),
]


def _make_timestamp(minutes: int) -> dt.datetime:
    return dt.datetime(2021, 3, 14) + dt.timedelta(minutes=minutes)


def _make_events(day_no: int) -> dict:
    if day_no == N_PANEL_DAYS - 3:
        return {"event_name_1": "first seen late", "event_type_1": "new type"}
    events = {}
    if day_no % 11 == 0:
        events |= {
            "event_name_1": TEXTS[day_no % len(TEXTS)],
            "event_type_1": TEXTS[day_no % 5],
        }
    if day_no % 33 == 0 or day_no % 50 == 0:
        events |= {
            "event_name_2": TEXTS[day_no % len(TEXTS)],
            "event_type_2": "no_event",
        }
    return events


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 20) + rows[:1] * 50
    return rng.sample(rows, len(rows))


def _make_demands(rng: random.Random, n: int, level: float) -> list[int]:
    return [
        round(rng.uniform(0.5, 1.5) * level * (1.6 if i % 7 < 2 else 1))
        for i in range(n)
    ]


def _make_panel(rng: random.Random) -> list[dict]:
    n = N_PANEL_DAYS
    prices = [round(3 + (i // 7 % 5) * 0.1, 2) for i in range(n)]
    gap_series = make_panel_rows(
        make_series_ids("gappy", "CA_1"), _make_demands(rng, n, 9), prices
    )
    rows = [
        *make_panel_rows(make_series_ids("plain"), _make_demands(rng, n, 5), prices),
        *make_panel_rows(
            make_series_ids("plain", "WI_1"),
            _make_demands(rng, n, 20),
            [None] * 13 + prices,
        ),
        *make_panel_rows(make_series_ids("constant"), [7] * n, [0.1] * n),
        *make_panel_rows(
            make_series_ids("huge"),
            [INT_MAX, -INT_MAX - 1] * 20 + [INT_MAX - 1] * 250 + [1],
        ),
        *make_panel_rows(
            make_series_ids("returns"), [3, -3] * (n // 2), prices[:400] + [0.0, -1.0]
        ),
        *make_panel_rows(
            make_series_ids("free"), _make_demands(rng, n, 2), [0.0] * 380
        ),
        *make_panel_rows(
            make_series_ids("holes"),
            _make_demands(rng, 200, 4) + [None] + _make_demands(rng, 330, 4),
        ),
        *make_panel_rows(
            make_series_ids("uncounted"), [None] * 40, [None] * 40, first=n - 39
        ),
        *make_panel_rows(make_series_ids("ended"), _make_demands(rng, 120, 3)),
        *make_panel_rows(
            make_series_ids("long enough"), _make_demands(rng, 113, 3), first=n - 112
        ),
        *make_panel_rows(
            make_series_ids("too short"), _make_demands(rng, 112, 3), first=n - 111
        ),
        *make_panel_rows(
            make_series_ids("new"), [2, None, 4], [None, None, 1.0], first=n - 2
        ),
        *(row for i, row in enumerate(gap_series) if i % 13 and not 500 < i < 508),
    ]
    for i, text in enumerate(TEXTS):
        series_ids = make_series_ids(text, f"TX_{text}", department=text) | {"id": text}
        rows += make_panel_rows(
            series_ids, _make_demands(rng, 1 + i * 3, 2), first=n - i * 3
        )
    return _with_duplicates(
        rng, [row | _make_events(int(row["day"][2:])) for row in rows]
    )


def _make_wide_series() -> list[dict]:
    return [
        *(
            make_series_ids(text, store)
            for text in TEXTS[:12]
            for store in ("TX_1", "CA_1")
        ),
        make_series_ids("a", "TX_2", department="HOBBIES_21"),
        make_series_ids("a", "depot") | {"state_id": "TX"},
        make_series_ids("0", "tx_1"),
    ]


def _make_sales(rng: random.Random) -> list[dict]:
    rows = []
    for series_no, series_ids in enumerate(_make_wide_series()):
        daily_sales = {
            f"d_{i + 1}": n
            for i, n in enumerate(_make_demands(rng, N_WIDE_DAYS, series_no % 9))
        }
        boundary_values = {
            "d_2": 126,
            "d_3": 127,
            "d_4": -128,
            "d_5": 32767,
            "d_6": INT_MAX - series_no,
        }
        missing_values = {
            "d_7": None,
            "d_8": None if series_no else -2,
            f"d_{rng.randint(9, 400)}": None,
        }
        rows.append(series_ids | daily_sales | boundary_values | missing_values)
    return rows


def _make_calendar() -> list[dict]:
    return [
        {
            **{
                "date": day(n),
                "d": f"d_{n}",
                "wm_yr_wk": week(n),
                "weekday": f"{day(n):%A}",
            },
            **{"wday": (n - 1) % 7 + 1, "month": day(n).month, "year": day(n).year},
            **{
                "snap_ca": n % 2,
                "snap_tx": n % 3 // 2,
                "snap_wi": 0,
                **_make_events(n),
            },
        }
        for n in range(1, N_WIDE_DAYS + 29)
        if n not in (10, N_WIDE_DAYS + 27)
    ]


def _make_prices(rng: random.Random) -> list[dict]:
    rows = []
    for series_no, series_ids in enumerate(
        [*_make_wide_series()[1:], make_series_ids("unsold", "aTXb")]
    ):
        for week_id in range(week(1), week(N_WIDE_DAYS + 60)):
            is_edge_case = series_no % 3 == 0 and rng.random() < 0.1
            price = (
                rng.choice([None, 0.0]) if is_edge_case else round(rng.uniform(1, 3), 2)
            )
            if not is_edge_case or rng.random() < 0.7:
                rows.append(series_ids | {"wm_yr_wk": week_id, "sell_price": price})
    return _with_duplicates(rng, rows)


def _make_feed(rng: random.Random) -> list[dict]:
    ids = [
        "plain_TX_1",
        "gappy_CA_1",
        "constant_TX_1",
        "ended_TX_1",
        "a",
        "A",
        "unknown",
        "",
        None,
    ]
    rows = [
        {
            "feed_id": feed_id,
            "received_at": _make_timestamp(rng.randrange(4)),
            "id": (series_id := rng.choice(ids)),
            "item_id": rng.choice(["plain", None]),
            "store_id": rng.choice(["TX_1", "TX_2", "", None]),
            "date": rng.choice(
                [None, day(rng.randint(380, 545)), day(rng.randint(539, 546))]
            ),
            "demand": (
                7
                if series_id == "constant_TX_1"
                else rng.choice([None, -1, *range(40)])
            ),
            "sell_price": rng.choice([None, 0.0, 1.1, 2.25, 3.0, 3.3]),
        }
        for feed_id in rng.sample(range(-50, 1000), 400)
    ]
    return _with_duplicates(rng, rows)


def _make_forecasts(rng: random.Random) -> list[dict]:
    rows = []
    for series_id in [
        "plain_TX_1",
        "plain_WI_1",
        "constant_TX_1",
        "returns_TX_1",
        "unknown",
        "null",
    ]:
        for day_no in range(N_PANEL_DAYS - 60, N_PANEL_DAYS + 29):
            origin = max(
                day_no - 1 - (day_no - 1 - N_PANEL_DAYS) % 28, N_PANEL_DAYS - 56
            )
            noisy = rng.choice(
                [None, -2.0, 5.0, 5.0, 7.0, rng.uniform(0, 30), rng.uniform(0, 9)]
            )
            predictions = {
                "noisy": noisy,
                "Noisy": noisy,
                "flat": 7.0,
                "high": rng.uniform(5, 20),
            }
            rows += [
                {"model_name": model_name, "id": series_id, "predicted": predicted}
                | {"origin_date": day(origin), "date": day(day_no)}
                for model_name, predicted in predictions.items()
                if (model_name, series_id) != ("high", "returns_TX_1")
            ]
    return _with_duplicates(rng, rows)


_ARGUMENTS = [
    None,
    [],
    [
        "--num-leaves",
        "8",
        "--learning-rate",
        "0.05",
        "--num-leaves",
        " 16 ",
        "--max-rounds",
    ],
    [
        "--data-folder",
        "--num-leaves",
        "--bagging-freq",
        "3",
        "--feature-fraction",
        "1e-1",
    ],
    ["--num-leaves", "8.0", "--learning-rate", "NaN", "--bagging-fraction", "1e999"],
    [
        "--max-rounds",
        "99999999999",
        "--min-data-in-leaf",
        None,
        None,
        "5",
        "--learning-rate",
        "1d",
    ],
    [
        "--Num-Leaves",
        "9",
        "--bagging-freq",
        "-2",
        "--feature-fraction",
        ".5",
        "--max-rounds",
        "",
    ],
]


def _runs(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "search_id": (search_id := max(run_id // 3, 20)),
            "experiment": TEXTS[search_id % 5],
            "search_kind": ["tuning", "tuning", "automatic", "Tuning"][search_id % 4],
            "algorithm": rng.choice(["boosted_trees", None]),
            "status": rng.choice(["Completed"] * 6 + ["completed", "Failed"]),
            "arguments": _ARGUMENTS[search_id % len(_ARGUMENTS)],
            "started_at": _make_timestamp(0),
            "ended_at": rng.choice([None, *map(_make_timestamp, range(8))]),
            "model_path": rng.choice([f"runs/{run_id}"] * 5 + [None]),
        }
        for run_id in range(180)
    ]


def _metrics(rng: random.Random) -> list[dict]:
    def sample_value() -> float | None:
        return rng.choice(
            [None, math.nan, math.inf, -math.inf, *(n / 20 for n in range(1, 25))]
        )

    metric_names = ["NRMSE", "normalized_root_mean_squared_error", "nrmse"]
    entries = [
        (rng.randrange(185), rng.choice(metric_names), None, sample_value())
        for _ in range(700)
    ]
    for run_id in range(8):
        steps = [None, *rng.choices(range(1, 100 * (run_id + 1)), k=40)]
        entries += [(run_id, "valid_rmse", step, sample_value()) for step in steps]
    improvement_after_early_stop = {1: 0.5, 125: 0.5, 126: 0.6, 127: 0.1}
    entries += [
        (9, "valid_rmse", *point) for point in improvement_after_early_stop.items()
    ]
    rows = [
        dict(zip(("run_id", "metric_name", "step", "metric_value"), entry))
        | {"log_id": log_id, "logged_at": _make_timestamp(rng.randrange(3))}
        for log_id, entry in enumerate(entries)
    ]
    return _with_duplicates(rng, rows)


def _make_registry() -> list[dict]:
    return [
        {
            "model_name": TEXTS[version // 3 % 5],
            "model_version": 2 * version,
            "run_id": run_id,
        }
        | {"model_path": "by hand", "registered_at": _make_timestamp(0)}
        for version, run_id in [
            *zip(range(60, 69), range(60, 69)),
            (75, 60),
            (76, None),
        ]
    ]


def _make_csv_line(**overrides: str) -> str:
    defaults = "x_TX_1,x,D_1,D,TX_1,TX,d_1,3,2020-02-29,12001,,,,,0,2.50".split(",")
    return ",".join((dict(zip(DEMAND_PANEL.names, defaults)) | overrides).values())


def _make_csv_lines() -> list[dict]:
    header = ",".join(DEMAND_PANEL.names)
    edge_cases = {
        "id": [
            "",
            '""',
            " ",
            '"a,b"',
            '"a""b"',
            'a"b',
            '"a"b',
            '"a',
            ' "a"',
            '"""',
            '""""',
        ],
        "event_name_1": [
            '"' + 'long,""' * 5000 + '"',
            "cr\rinside",
            "\u2028",
            "\ufeff",
        ],
        "date": [
            "",
            "2021-02-29",
            "2020-2-3",
            "2020-02-03 ",
            "0000-01-01",
            "1582-10-10",
        ],
        "demand": [
            "",
            "-0",
            "007",
            "+1",
            "1.0",
            " 1",
            "\u0661",
            '"5"',
            "2147483648",
            "1\u0085",
        ],
        "wm_yr_wk": ["9223372036854775807", "9223372036854775808"],
        "sell_price": [
            "",
            "-1",
            ".5",
            "5.",
            "1e3",
            "NaN",
            "2.5\r",
            "2.5\r\r",
            '"2.5"\r',
            "2,5",
        ],
    }
    edge_case_lines = [
        _make_csv_line(**{name: text})
        for name, texts in edge_cases.items()
        for text in texts
    ]
    daily_lines = [
        _make_csv_line(id=f"s{n % 3}", date=str(day(n)), demand="")
        for n in range(1, 40)
    ]
    files = {
        ("odd", "train.csv"): [
            "\ufeff" + header + "\r",
            *edge_case_lines,
            "",
            "\r",
            header,
            "short,line",
        ],
        ("odd", "train_1.csv"): [header, *daily_lines],
        ("rounds", "train_1.csv"): [
            header,
            *daily_lines,
            *daily_lines[:2],
            _make_csv_line(snap_tx="0.5"),
        ],
        ("rounds", "train_2.csv"): [header, *daily_lines[:5]],
        ("near miss", "Train.csv"): [
            '\ufeff"a ""b""",,a',
            "1,2.0,2020-01-01",
            '"-3",4,',
            "1,2",
        ],
        ("near miss", "train.csv "): ['bad"header', "1"],
        ("header only", "train.csv"): [header],
        ("header only", "train_1.csv"): ["", *daily_lines],
    }
    rows = [
        {"folder": folder, "file_name": name, "line_no": line_no, "line": line}
        for (folder, name), texts in files.items()
        for line_no, line in enumerate(texts, start=1)
    ]
    return [row | {"line_id": line_id} for line_id, row in enumerate(rows)]


def _make_request_bodies() -> list[str | None]:
    keys = f'"store_id": "TX_1", "item_id": "plain", "date": "{day(N_PANEL_DAYS + 1)}"'
    fields = [
        *(
            '"sell_price": NaN',
            '"sell_price": 2',
            '"sell_price": 1e2',
            '"sell_price": "2.5"',
        ),
        *(
            '"sell_price": 123456789012345678901234567890123456789012',
            '"y_query": -0.25',
        ),
        *(
            '"sell_price": Infinity',
            '"sell_price": -NaN',
            '"sell_price": 01',
            '"y_query": true',
        ),
        *(
            '"snap_tx": 1.0',
            '"snap_tx": 1e0',
            '"snap_tx": "1"',
            '"snap_tx": -0',
            '"snap_tx": NaN',
        ),
        *(
            '"wm_yr_wk": 9223372036854775807',
            '"wm_yr_wk": 9223372036854775808',
            '"id": 5',
        ),
        *(
            '"id": "NaN \\" NaN \\\\", "y_query": NaN',
            '"id": "\\u00e9\\ud83d\\ude00\\n"',
        ),
        *(
            '"id": ["a"]',
            '"id": {}',
            '"id": null',
            '"ID": 5',
            '"more": {"a": [NaN], "a": 1}',
        ),
        *(
            '"id": 5, "id": "last"',
            '"id": "first", "id": 5',
            '"id": "raw\ttab"',
            '"date": null',
        ),
        *(
            '"date": 20200101',
            '"date": "2021-02-30"',
            '"date": "2021-6-1"',
            '"item_id": NaN',
        ),
        *(
            '"date": "2021-06-01T00:00:00"',
            '"date": "bad", "snap_tx": "bad"',
            '"item_id": "Plain"',
        ),
        *(f'"date": "{day(N_PANEL_DAYS + horizon)}"' for horizon in (0, 28, 29)),
    ]
    valid = f'{{"data": [{{{keys}}}]}}'
    return [
        *(
            None,
            "",
            " ",
            "null",
            "5",
            '"text"',
            "[]",
            "{}",
            "ping",
            valid[:-2],
            f"[{valid}]",
        ),
        *(
            valid,
            f" \n{valid}\t\r\n",
            f"{valid} x",
            f"{valid}{valid}",
            f"{valid},{valid}",
            f"{valid}]",
        ),
        *(
            f'{valid},"x"]',
            f"\ufeff{valid}",
            valid.replace('"', "'"),
            valid.replace("data", "Data"),
        ),
        *(
            '{"data": []}',
            '{"data": null}',
            '{"data": {}}',
            '{"data": "[]"}',
            '{"data": NaN}',
        ),
        *(
            f'{{"data": [{{{keys}}}, {invalid}]}}'
            for invalid in ("5", "null", "[]", "{}", '"{}"')
        ),
        f'{{"data": [], "data": [{{{keys}}}, {{{keys}}}]}}',
        *(f'{{"data": [{{{keys}}}, {{{keys}, {field}}}]}}' for field in fields),
        f'{{"data": [{{{keys}, "date": "x"}}, {{}}]}}',
    ]


def _make_reply_bodies() -> list[str | None]:
    midnight_ms = (day(N_PANEL_DAYS) - dt.date(1970, 1, 1)).days * 86_400_000

    def make_reply(forecasts: list, *dates: object, **overrides: object) -> str:
        index = [
            {"date": date, "item_id": "plain", "store_id": "TX_1"} for date in dates
        ]
        return json.dumps({"forecast": forecasts, "index": index} | overrides)

    return [
        *(
            None,
            "",
            "[]",
            "{}",
            make_reply([1.5], midnight_ms)[:-3],
            make_reply([1.5], midnight_ms) + "x",
        ),
        *(
            make_reply([]),
            make_reply([1.0]),
            make_reply([], midnight_ms),
            make_reply([1], midnight_ms, forecast={}),
        ),
        *(
            '{"error": "two\\nlines"}',
            '{"error": ""}',
            '{"error": 5}',
            '{"Error": "x"}',
        ),
        *(
            make_reply([2.0], midnight_ms, error="wins"),
            make_reply([2.5], midnight_ms, error=None),
        ),
        make_reply(
            [1, 2.5, 9.0], midnight_ms - 1, midnight_ms, midnight_ms + 86_399_999
        ),
        make_reply([None, "3", True, [1], math.nan], *[midnight_ms] * 5),
        make_reply([1.0] * 5, -1, float(midnight_ms), str(midnight_ms), None, 2**62),
        make_reply(
            [1.0] * 3,
            index=[5, None, {"date": midnight_ms, "item_id": 7, "Store_id": "TX_1"}],
        ),
        *(make_reply([n / 2], midnight_ms - n % 3 * 86_400_000) for n in range(12)),
    ]


@cache
def tables() -> dict[str, list[dict]]:
    rng = random.Random(5)
    requests = [
        {
            "request_id": request_id,
            "received_at": _make_timestamp(request_id),
            "body": body,
        }
        for request_id, body in enumerate(_make_request_bodies())
    ]
    replies = [
        {
            "reply_id": reply_id,
            "replied_at": _make_timestamp(-reply_id // 5),
            "body": body,
        }
        | {"service_name": TEXTS[reply_id % 2]}
        for reply_id, body in enumerate(_make_reply_bodies())
    ]
    return {
        "retail_calendar": _make_calendar(),
        "sales_wide": _make_sales(rng),
        "sell_prices": _make_prices(rng),
        "demand_panel": _make_panel(rng),
        "demand_feed": _make_feed(rng),
        "panel_csv_lines": _make_csv_lines(),
        "score_requests": _with_duplicates(rng, requests),
        "score_replies": _with_duplicates(rng, replies),
        "candidate_forecasts": _make_forecasts(rng),
        "training_runs": _runs(rng),
        "run_metrics": _metrics(rng),
        "model_registry": _make_registry(),
    }
