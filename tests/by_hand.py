"""Pure Python reference parsers for CSV and JSON, used to verify the Spark expressions."""

import datetime as dt
import json
import re
from contextlib import suppress

from shelfcast.sources.schemas import DEMAND_PANEL, SCORE_RECORD

_INTEGER_BITS = {"demand": 32, "wm_yr_wk": 64, "snap_tx": 32}


def real_date(text: str) -> dt.date | None:
    try:
        date = dt.date.fromisoformat(text)
    except ValueError:
        return None
    return date if date.isoformat() == text else None


def is_integer(text: str) -> bool:
    digits = text.removeprefix("-")
    return digits.isascii() and digits.isdigit()


def is_decimal(text: str) -> bool:
    integer_part, point, fraction = text.partition(".")
    return is_integer(integer_part) and (
        not point or bool(re.fullmatch("[0-9]+", fraction))
    )


def split_fields(line: str) -> list[str] | None:
    """Split a CSV line into fields with a state machine. Return None if the quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        match state, character:
            case "quoted", '"':
                state = "closed"
            case "quoted", _:
                fields[-1] += character
            case _, ",":
                fields, state = [*fields, ""], "start"
            case "start", '"':
                state = "quoted"
            case "closed", '"':
                fields[-1], state = fields[-1] + '"', "quoted"
            case ("closed", _) | (_, '"'):
                return None
            case _:
                fields[-1], state = fields[-1] + character, "bare"
    return None if state == "quoted" else fields


def parse_panel_line(line: str) -> dict:
    fields = split_fields(line)
    if fields is None or len(fields) != len(DEMAND_PANEL):
        return {"status": "bad_shape"}
    values = {name: text for name, text in zip(DEMAND_PANEL.names, fields) if text}
    if not {"id", "date"} <= set(values):
        return {"status": "missing_key"}
    if not (date := real_date(values["date"])):
        return {"status": "bad_date"}
    for name in _INTEGER_BITS.keys() & values.keys():
        limit = 2 ** (_INTEGER_BITS[name] - 1)
        if not (is_integer(values[name]) and -limit <= int(values[name]) < limit):
            return {"status": "bad_number"}
        values[name] = int(values[name])
    if "sell_price" in values:
        if not is_decimal(values["sell_price"]):
            return {"status": "bad_number"}
        values["sell_price"] = float(values["sell_price"])
    return values | {"status": "ok", "date": date}


def parse_panel_lines(rows: list[dict]) -> list[dict]:
    data_lines = (
        (row, row["line"].removesuffix("\r")) for row in rows if row["line_no"] != 1
    )
    return [row | parse_panel_line(text) for row, text in data_lines if text]


def _parse_json_object(body: str | None) -> dict | None:
    try:
        value = json.loads(body or "", parse_constant={"NaN": None}.__getitem__)
    except (KeyError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _coerce_value(value: object, type_name: str) -> object:
    match type_name:
        case "long":
            return value if type(value) is int and -(2**63) <= value < 2**63 else None
        case "double":
            return float(value) if type(value) in (int, float) else None
    return value if isinstance(value, str) else None


def parse_request(body: str | None) -> dict:
    """Parse a request body and return its `records`, or a rejection `reason` if it is invalid."""
    if (request := _parse_json_object(body)) is None:
        return {"reason": "not_json"}
    data = request.get("data")
    if not isinstance(data, list) or not data:
        return {"reason": "no_data"}
    field_types = {f.name: f.dataType.typeName() for f in SCORE_RECORD} | {
        "y_query": "double"
    }
    records = []
    for record_no, record in enumerate(data, start=1):
        fields = record.items() if isinstance(record, dict) else ()
        values = {
            k: _coerce_value(v, field_types[k])
            for k, v in fields
            if k in field_types and v is not None
        }
        error_context = {"record_no": record_no, "n_records": len(data)}
        if not {"store_id", "item_id", "date"} <= set(values):
            return error_context | {"reason": "missing_key"}
        if None in values.values():
            return error_context | {"reason": "bad_type"}
        if not (date := real_date(values["date"])):
            return error_context | {"reason": "bad_date"}
        records.append(values | {"record_no": record_no, "date": date})
    return {"records": records}


def parse_reply(body: str | None) -> list[dict]:
    reply = _parse_json_object(body) or {}
    if isinstance(reply.get("error"), str):
        return [{"record_no": 0, "status": "error", "message": reply["error"]}]
    forecasts = reply.get("forecast")
    index = reply.get("index")
    if {type(forecasts), type(index)} != {list} or len(forecasts) != len(index):
        return [{"record_no": 0, "status": "malformed"}]
    rows = []
    for record_no, (forecast, entry) in enumerate(zip(forecasts, index), start=1):
        entry = entry if isinstance(entry, dict) else {}
        row = {
            name: _coerce_value(entry.get(name), "string")
            for name in ("item_id", "store_id")
        }
        epoch_ms = _coerce_value(entry.get("date"), "long")
        if epoch_ms is not None:
            with suppress(OverflowError):
                row["date"] = dt.date(1970, 1, 1) + dt.timedelta(
                    days=epoch_ms // 86_400_000
                )
        forecast = _coerce_value(forecast, "double")
        rows.append(
            row | {"record_no": record_no, "status": "ok", "forecast": forecast}
        )
    return rows
