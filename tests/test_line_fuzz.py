"""Generated raw log lines, many deliberately malformed (made up for the test), parsed by
Spark and by a plain-Python statement of the ingest rules; both must agree line by line."""

import datetime as dt
import random
import re

from basketflow.sources.text import parse_log_lines

BLANK = re.compile(r"[ \t\n\x0b\f\r]*")
DIGITS = re.compile(r"[0-9]+")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}")


def python_rules(line: str):
    if line.endswith("\r"):
        line = line[:-1]
    if BLANK.fullmatch(line):
        return "blank"
    f = line.split("\t")
    if len(f) != 6:
        return None

    def integer(s, bits):
        return int(s) if DIGITS.fullmatch(s) and int(s) < 2 ** (bits - 1) else None

    user, item, code, cat = integer(f[0], 64), integer(f[1], 64), integer(f[2], 32), integer(f[4], 64)
    t = f[5].strip(" ")
    if None in (user, item, code, cat) or not TIME.fullmatch(t) or int(t[11:]) > 23:
        return None
    try:
        date = dt.date.fromisoformat(t[:10])
    except ValueError:
        return None
    return (user, item, code, f[3] or None, cat, date, int(t[11:]))


def random_line(rng: random.Random) -> str:
    fields = [str(rng.randint(1, 10**9)), str(rng.randint(1, 10**9)), str(rng.randint(0, 5)),
              rng.choice(["", "abc12", "x" * 300]), str(rng.randint(1, 10**7)),
              f"{rng.randint(2013, 2015)}-{rng.randint(1, 12):02d}-{rng.randint(1, 31):02d} {rng.randint(0, 25):02d}"]
    m = rng.random()
    if m < 0.08:
        fields[rng.randrange(6)] = rng.choice(["", " ", "NaN", "-1", "+3", "1.5", "9" * 20, "０１"])
    elif m < 0.14:
        fields = fields[: rng.randint(1, 5)]
    elif m < 0.18:
        fields.append("extra")
    elif m < 0.24:
        fields[5] = rng.choice([" ", "  ", "\t"])[0] + fields[5] + rng.choice(["", " "])
    elif m < 0.28:
        fields[5] = fields[5].replace("-", "/")
    elif m < 0.31:
        fields[5] = fields[5][:10]
    line = "\t".join(fields)
    r = rng.random()
    if r < 0.05:
        line += "\r"
    elif r < 0.07:
        line = rng.choice(["", "   ", "\t", " \r"])
    return line


def test_parser_agrees_with_the_rules(spark):
    rng = random.Random(7)
    lines = [random_line(rng) for _ in range(600)]
    parsed = parse_log_lines(spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "id int, line string"))
    # parse_log_lines keeps only the line text, so match rows back through it.
    got = {}
    for r in parsed.collect():
        got.setdefault(r["line"], []).append(
            (r["user_id"], r["item_id"], r["behavior_type"], r["user_geohash"], r["item_category"], r["date"], r["hour"])
            if r["good"] else None
        )
    for line in lines:
        want = python_rules(line)
        key = line[:-1] if line.endswith("\r") else line
        if want == "blank":
            assert key not in got, repr(line)
            continue
        assert key in got, repr(line)
        assert got[key][0] == want, (repr(line), got[key][0], want)


def python_time(text):
    if text is None:
        return None
    t = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", text)
    if not TIME.fullmatch(t) or int(t[11:]) > 23:
        return None
    try:
        return dt.date.fromisoformat(t[:10]), int(t[11:])
    except ValueError:
        return None


def test_event_time_parsing_agrees_with_the_rules(spark):
    from basketflow.operators.prepare import parse_event_time

    rng = random.Random(11)
    texts = [None]
    for _ in range(400):
        t = f"{rng.randint(2013, 2015)}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d} {rng.randint(0, 25):02d}"
        m = rng.random()
        if m < 0.15:
            t = rng.choice([" ", "\t", "  "]) + t + rng.choice(["", " ", "\n"])
        elif m < 0.25:
            t = t[:-1]
        elif m < 0.3:
            t = t.replace("-", "/")
        elif m < 0.33:
            t = "1970-01-01 00"
        texts.append(t)
    raw = spark.createDataFrame(
        [(i, i, 1, "", 1, t) for i, t in enumerate(texts)],
        "user_id long, item_id long, behavior_type int, user_geohash string, item_category long, time string",
    )
    got = {r["user_id"]: r for r in parse_event_time(raw).collect()}
    for i, t in enumerate(texts):
        want = python_time(t)
        r = got[i]
        if want is None:
            assert (r["date"], r["hour"], r["epoch_s"]) == (None, None, None), repr(t)
        else:
            assert (r["date"], r["hour"]) == want, repr(t)
            epoch = (want[0] - dt.date(1970, 1, 1)).days * 86400 + want[1] * 3600
            assert r["epoch_s"] == epoch and r["user_geohash"] is None
