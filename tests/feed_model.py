"""Row-by-row models of the change rules, the way a trigger would apply them one change at a time."""

from __future__ import annotations

import datetime as dt
import decimal


def booking_reason(op, pid, amount):
    if op in ("INSERT", "UPDATE") and pid is not None and len(pid.encode("utf-8")) != 5:
        return "passenger_id length"
    if op == "INSERT" and amount is not None and amount <= 0:
        return "amount not positive"
    if op == "INSERT" and amount is not None and amount > decimal.Decimal(10000):
        return "amount above 10000"
    return None


def apply_bookings(base: dict, feed: list[dict], passengers: set):
    """Returns (table, rejects {seq: reason}, placeholders set, audits {seq: (op, key, old, new)})."""
    table = dict(base)
    rejects, audits, placeholders = {}, {}, set()
    seen = set()
    known = set(passengers)
    for ch in sorted(feed, key=lambda c: c["seq"]):
        if ch["seq"] in seen:
            continue
        seen.add(ch["seq"])
        op, key = ch["op"], ch["booking_no"]
        img = (ch["passenger_id"], ch["booking_date"], ch["total_amount"])
        reason = booking_reason(op, ch["passenger_id"], ch["total_amount"])
        if reason:
            rejects[ch["seq"]] = reason
            continue
        if op == "INSERT":
            if key is None:
                audits[ch["seq"]] = ("INSERT", None, None, img)
                if img[0] is not None and img[0] not in known:
                    placeholders.add(img[0])
                    known.add(img[0])
                continue
            if key in table:
                rejects[ch["seq"]] = "duplicate key"
                continue
            table[key] = img
            audits[ch["seq"]] = ("INSERT", key, None, img)
            if img[0] is not None and img[0] not in known:
                placeholders.add(img[0])
                known.add(img[0])
        elif op == "UPDATE":
            if key is None or key not in table:
                continue
            old = table[key]
            table[key] = img
            audits[ch["seq"]] = ("UPDATE", key, old, img)
            if old[0] is not None and img[0] is not None and img[0] != old[0] and img[0] not in known:
                placeholders.add(img[0])
                known.add(img[0])
        elif op == "DELETE":
            if key is None or key not in table:
                continue
            audits[ch["seq"]] = ("DELETE", key, table.pop(key), None)
    return table, rejects, placeholders, audits


def apply_passengers(base: dict, feed: list[dict], trains: set, as_of: dt.datetime):
    table = dict(base)
    rejects, placeholders, seen, known = {}, set(), set(), set(trains)
    for ch in sorted(feed, key=lambda c: c["seq"]):
        if ch["seq"] in seen:
            continue
        seen.add(ch["seq"])
        op, key = ch["op"], ch["passenger_id"]
        dob, age = ch["passenger_dob"], ch["passenger_age"]
        img = [ch["passenger_fname"], ch["passenger_lname"], dob, age, ch["train_id"]]
        if op == "INSERT":
            if dob is not None:
                img[3] = as_of.year - dob.year
            a = img[3]
            if a is not None and (a < 0 or a > 150):
                rejects[ch["seq"]] = "invalid age"
                continue
            if dob is not None and dob > as_of.date():
                rejects[ch["seq"]] = "future birth date"
                continue
            if key in table:
                rejects[ch["seq"]] = "duplicate key"
                continue
            table[key] = tuple(img)
            if img[4] is not None and img[4] not in known:
                placeholders.add(img[4])
                known.add(img[4])
        elif op == "UPDATE":
            if key not in table:
                continue
            old = table[key]
            if dob is not None and dob != old[2]:
                img[3] = as_of.year - dob.year
            table[key] = tuple(img)
            if old[4] is not None and img[4] is not None and img[4] != old[4] and img[4] not in known:
                placeholders.add(img[4])
                known.add(img[4])
        elif op == "DELETE":
            table.pop(key, None)
    return table, rejects, placeholders
