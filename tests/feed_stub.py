"""A stand-in for the delivery service: serves pages from a JSON-lines file.

The file path arrives as the feed's endpoint; the time ranges asked for are noted beside it. Records are made up by the tests that
write the file.
"""

import json


def fetch(kind, params):
    if "from" in params:
        with open(params["endpoint"] + ".asked", "a", encoding="utf-8") as fh:
            fh.write(f"{params['from']},{params['to']}\n")
    with open(params["endpoint"], encoding="utf-8") as fh:
        records = [json.loads(line) for line in fh if line.strip()]
    if kind == "deliveries":
        if "from" in params:
            records = [r for r in records if params["from"] <= r["order_ts"] < params["to"]]
        records.sort(key=lambda r: (r["order_ts"], r["delivery_id"]), reverse=params["sort_direction"] == "desc")
    else:
        records.sort(key=lambda r: r["_id"])
    start = params["offset"]
    return records[start : start + params["limit"]]
