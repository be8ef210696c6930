"""The time parser against a plain-Python reading of the same rules, on
random time text (valid and impossible dates, fractions of 1 to 9 digits,
zones, both separators, and broken layouts)."""

from __future__ import annotations

import datetime as dt
import random
import re

from fleetlake.functions.timeparse import parse_event_time

_FORM = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?(Z|[+-]\d{2}:\d{2})?"
)


def reference(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    m = _FORM.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    micros = int((frac or "")[:6].ljust(6, "0"))
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micros)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def _sample(rnd: random.Random) -> str:
    y = rnd.randint(1970, 2099)
    mo = rnd.randint(1, 12) if rnd.random() < 0.9 else rnd.choice([0, 13])
    d = rnd.randint(1, 28) if rnd.random() < 0.8 else rnd.choice([29, 30, 31, 32])
    text = f"{y:04d}-{mo:02d}-{d:02d}"
    if rnd.random() < 0.85:
        h = rnd.randint(0, 23) if rnd.random() < 0.95 else 24
        mi = rnd.randint(0, 59) if rnd.random() < 0.95 else 60
        text += rnd.choice("TT ") + f"{h:02d}:{mi:02d}"
        if rnd.random() < 0.9:
            text += f":{rnd.randint(0, 59):02d}"
            if rnd.random() < 0.7:
                text += "." + "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 9)))
    r = rnd.random()
    if r < 0.4:
        text += "Z"
    elif r < 0.75:
        text += f"{rnd.choice('+-')}{rnd.randint(0, 14):02d}:{rnd.choice([0, 30, 45]):02d}"
    if rnd.random() < 0.05:
        text = rnd.choice([text[:-1], text + "x", text.replace("-", "/"), " " + text, text[2:]])
    return text


def test_parser_matches_reference_rules(spark):
    rnd = random.Random(20260315)
    texts = [_sample(rnd) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_event_time("s")).collect()]
    mismatches = [(t, g, reference(t)) for t, g in zip(texts, got) if g != reference(t)]
    assert not mismatches, mismatches[:10]
    parsed = sum(g is not None for g in got)
    assert 1000 < parsed < len(texts) - 300
