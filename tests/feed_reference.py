"""A plain-Python reading of the feed record rules, used to check the Spark parse record by record."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

TEXT = ("county", "store_name", "category_name")
MEASURES = ("volume_sold_liters", "volume_sold_gallons", "sale_dollars")


def _number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            x = float(v)
        except ValueError:
            return None
        return x if math.isfinite(x) else None
    return None


def parse(record):
    """(reason, fields) for one record; reason is None when the record is valid."""
    if record is None or record.strip() == "":
        return "empty", None
    try:
        obj = json.loads(record)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    key = obj.get("invoice_and_item_number")
    if not isinstance(key, str) or key == "":
        return "missing_key", None
    d = obj.get("date")
    if not (isinstance(d, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", d)):
        return "bad_date", None
    try:
        day = dt.date.fromisoformat(d)
    except ValueError:
        return "bad_date", None
    fields = {"invoice_and_item_number": key, "date": day}
    for f in TEXT:
        v = obj.get(f)
        if v is not None and not isinstance(v, str):
            return "bad_value", None
        fields[f] = v
    for f in MEASURES:
        v = obj.get(f)
        x = None if v is None else _number(v)
        if v is not None and x is None:
            return "bad_value", None
        fields[f] = x
    v = obj.get("bottles_sold")
    x = None if v is None else _number(v)
    if v is not None and (x is None or not float(x).is_integer()):
        return "bad_value", None
    fields["bottles_sold"] = None if x is None else int(x)
    return None, fields
