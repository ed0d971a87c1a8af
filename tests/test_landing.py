"""Text parsing: the Spark parsers against a line-by-line Python parser."""

import re

import pytest
from reelscore.sources.tables import read_table
from tests.helpers import data_dir

NULLS = {"", "N/A", "NA", "null"}
INT = re.compile(r"^-?[0-9]+$")


def _text(raw: bytes) -> str:
    t = raw.decode("latin-1")
    return t[:-1] if t.endswith("\r") else t


def brute_ratings(rows):
    good = {}
    for path, no, raw in rows:
        if not path.endswith("/ratings.tsv"):
            continue
        t = _text(raw)
        if t.strip() == "":
            continue
        f = [x.strip(" ") for x in t.split("\t")]
        if len(f) != 4 or not all(INT.match(f[i]) for i in (0, 1, 3)) or not (f[2] == "" or INT.match(f[2])):
            continue
        good[(path, no)] = (int(f[0]), int(f[1]), None if f[2] == "" else int(f[2]), int(f[3]))
    return good


def _pipe_split(t: str):
    out, i = [], 0
    while True:
        if t.startswith('"', i):
            j = t.find('"', i + 1)
            if j >= 0 and (j + 1 == len(t) or t[j + 1] == "|"):
                out.append(t[i + 1:j])
                i = j + 1
            else:
                k = t.find("|", i)
                out.append(t[i:] if k < 0 else t[i:k])
                i = len(t) if k < 0 else k
        else:
            k = t.find("|", i)
            out.append(t[i:] if k < 0 else t[i:k])
            i = len(t) if k < 0 else k
        if i >= len(t):
            return out
        i += 1
        if i == len(t):
            out.append("")
            return out


def brute_movies(rows):
    good = {}
    for path, no, raw in rows:
        if not path.endswith("/catalog.psv"):
            continue
        f = _pipe_split(_text(raw))
        if len(f) != 24 or not INT.match(f[0].strip()):
            continue
        vals = [None if x in NULLS else x for x in f]
        if any(v not in (None, "0", "1") for v in vals[5:]):
            continue
        good[(path, no)] = (int(f[0]), *vals[1:5], *[None if v is None else int(v) for v in vals[5:]])
    return good


def brute_viewers(rows):
    good = {}
    for path, no, raw in rows:
        if not path.endswith("/members.psv"):
            continue
        f = _text(raw).split("|")
        if len(f) != 5 or not INT.match(f[0].strip()):
            continue
        vals = [None if x in NULLS else x for x in f]
        if vals[1] is not None and not INT.match(vals[1].strip()):
            continue
        good[(path, no)] = (int(f[0]), None if vals[1] is None else int(vals[1]), *vals[2:])
    return good


def _spark_rows(parsed, cols):
    return {(r.file_path, r.line_no): tuple(r[c] for c in cols) for r in parsed.good.collect()}


# Made up for the test: lines shaped like the dirty deliveries.
ODD_LINES = [
    ("in/b1/ratings.tsv", 1, b"user_id\titem_id\trating\ttimestamp"),
    ("in/b1/ratings.tsv", 2, b" 7\t8 \t\t1700000000\r"),
    ("in/b1/ratings.tsv", 3, b"   "),
    ("in/b1/ratings.tsv", 4, b"7\t8\t4\t1700000000\t"),
    ("in/b1/ratings.tsv", 5, b"7\t8\tfour\t1700000000"),
    ("in/b1/ratings.tsv", 6, b"7\t8\t10\t1700000000"),
    ("in/b1/catalog.psv", 1, b'5|"A | B (1999)"|01-Jan-1999|||0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|1'),
    ("in/b1/catalog.psv", 2, "6|Café (2001)|N/A|||0|1|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|".encode("utf-8")),
    ("in/b1/catalog.psv", 3, b'7|The "Q" Show (1950)|1950|||0|0|x|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0'),
    ("in/b1/members.psv", 1, b"9|N/A|M|Se\xf1or clerk|01234"),
    ("in/b1/members.psv", 2, b"10|33|F|clerk|01234|"),
    ("in/b1/members.psv", 3, b"11|abc|F|clerk|99999"),
]


def test_text_files_round_trip(spark, tmp_path):
    from reelscore.sources import text_files as tf

    t = read_table(spark, data_dir("odd"), "movies")
    v = read_table(spark, data_dir("odd"), "viewers")
    r = read_table(spark, data_dir("odd"), "ratings").select("user_id", "item_id", "rating", "timestamp")
    # Text holds no distinction between null and the null tokens, so compare
    # with the tokens turned into null, as the reader does.
    tf.write_text(t, str(tmp_path / "catalog"), "|")
    tf.write_text(v, str(tmp_path / "members"), "|")
    tf.write_text(r, str(tmp_path / "ratings"), "\t")
    want_t = tf._null_tokens(t.replace("", None), tf.NULL_TOKENS)
    want_v = tf._null_tokens(v.replace("", None), tf.NULL_TOKENS)
    def rows(df):
        return sorted((tuple(x) for x in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))

    assert rows(tf.read_movies_text(spark, str(tmp_path / "catalog"))) == rows(want_t)
    assert rows(tf.read_viewers_text(spark, str(tmp_path / "members"))) == rows(want_v)
    assert rows(tf.read_ratings_text(spark, str(tmp_path / "ratings"))) == rows(r)
    zips = {row.zip_code for row in tf.read_viewers_text(spark, str(tmp_path / "members")).collect()}
    assert any(z and z.startswith("0") for z in zips)
