"""Similar movies and the backtest of recommendations against brute force."""

import collections

import pytest

from reelscore.operators import similarity
from reelscore.operators.recommendations import recommend
from reelscore.operators.similarity import similar_by_fans
from reelscore.plans import discovery
from reelscore.sources.tables import read_table
from reelscore.storage import save_table
from tests.helpers import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_similar_movies_match_reference_sql(spark, scale):
    tables = data_dir(scale)
    assert assert_same_rows(discovery.similar_movies(spark, tables), discovery.SIMILAR_MOVIES_SQL, tables) > 0


def test_similarity_ignores_repeats_dislikes_and_missing_ids(spark):
    likes = [(u, m, 5) for m, users in {1: "abcd", 2: "abc", 3: "cd", 4: "a", 5: "ab"}.items() for u in map(ord, users)]
    rows = [*likes, likes[0], (ord("c"), 5, 3), (None, 5, 5), (ord("d"), None, 5), (ord("d"), 5, None)]
    got = similar_by_fans(spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating int"), n=2)
    found = {(r["item_id"], r["rank"]): (r["similar_item_id"], r["common_fans"], r["similarity"]) for r in got.collect()}
    assert found == {
        (1, 1): (2, 3, 0.75), (1, 2): (3, 2, 0.5), (2, 1): (1, 3, 0.75), (2, 2): (5, 2, 2 / 3),
        (3, 1): (1, 2, 0.5), (5, 1): (2, 2, 2 / 3), (5, 2): (1, 2, 0.5),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backtest_counts_the_picks_that_came_true(spark, tmp_path, scale):
    tables = data_dir(scale)
    ratings, movies, viewers = (read_table(spark, tables, t) for t in ("ratings", "movies", "viewers"))
    cut = int(discovery.BACKTEST_FROM.timestamp())
    items = {r[0] for r in movies.select("item_id").collect()} - {None}
    people = {r[0] for r in viewers.select("user_id").collect()}
    before, after, fans = collections.defaultdict(set), collections.defaultdict(dict), collections.Counter()
    for user, item, rating, time in ratings.select("user_id", "item_id", "rating", "timestamp").collect():
        good = rating is not None and rating >= 4
        if time is not None and time < cut:
            before[user].add(item)
            fans[item] += good
        elif time is not None:
            after[user][item] = after[user].get(item, False) or good
    model = collections.defaultdict(set)
    for r in recommend(ratings.where(f"timestamp < {cut}"), movies, viewers).collect():
        model[r["user_id"]].add(r["item_id"])
    want = {}
    for user in people:
        new = {i: good for i, good in after[user].items() if i in items - before[user]}
        popular = set(sorted(items - before[user], key=lambda i: (-fans[i], i))[:10])
        if new:
            lists = (new.keys(), new.keys() & model[user], new.keys() & popular)
            want[user] = tuple(n for picks in lists for n in (len(picks), sum(new[i] for i in picks)))
    out = str(tmp_path / "backtest")
    got = {r["user_id"]: tuple(r)[1:] for r in discovery.recommendation_backtest(spark, tables, out).collect()}
    assert got == want
    totals = {r["list"]: (r["viewers"], r["picks_rated"], r["picks_liked"]) for r in spark.read.parquet(f"{out}/totals").collect()}
    columns = list(zip(*want.values()))
    assert not want or totals == {m: (len(want), sum(columns[2 + 2 * k]), sum(columns[3 + 2 * k])) for k, m in enumerate(discovery.LISTS)}


def test_pairs_of_movies_with_common_fans_are_never_stored(spark, monkeypatch):
    stored = []

    def counted(rows, path):
        saved = save_table(rows, path)
        stored.append(saved.count())
        return saved

    monkeypatch.setattr(similarity, "save_table", counted)
    likes = [(u, m) for u in range(9) for m in range(120) if (u * m) % 7 != 3]
    fans = collections.defaultdict(set)
    for u, m in likes:
        fans[m].add(u)
    want = {}
    for a in fans:
        near = [(-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), -len(fans[a] & fans[b]), b) for b in fans if b != a]
        want |= {(a, rank): b for rank, (_, _, b) in enumerate(sorted(near)[:10], 1)}
    ratings = spark.createDataFrame(likes, "user_id bigint, item_id bigint").selectExpr("*", "4 AS rating")
    for block_fans in (40, 10_000):
        got = similar_by_fans(ratings, block_fans=block_fans).collect()
        assert {(r["item_id"], r["rank"]): r["similar_item_id"] for r in got} == want
    assert stored and max(stored) <= len(likes) < 120 * 119 / 2
