"""Determinants equal a search over all column sets; reach and returning users equal plain counts."""

import datetime
import random
import tempfile
from itertools import combinations

import pytest

from clickscope.operators import determinants, reach, users


def plain_determinants(rows, columns):
    found = set()
    for target, c in enumerate(columns):
        sets = []
        for size in range(len(columns)):
            for chosen in combinations([k for k in range(len(columns)) if k != target], size):
                pairs = {(tuple(r[k] for k in chosen), r[target]) for r in rows}
                if rows and len(pairs) == len({p[0] for p in pairs}) and not any(set(s) <= set(chosen) for s in sets):
                    sets.append(chosen)
        found |= {(c, ",".join(sorted(columns[k] for k in s)), len(s)) for s in sets}
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_determinants_equal_a_full_search(spark, seed):
    pick = random.Random(seed)
    columns = ["b", "a", "d", "c", "e"]
    rows = []
    for _ in range(14):
        a, b, c = (pick.choice([None, "x", "y", "X"]) for _ in range(3))
        rows.append((b, a, f"{a}{b}", c, "same"))
    df = spark.createDataFrame(rows + rows[:3], ", ".join(f"{c} string" for c in columns))
    assert {tuple(r) for r in determinants.minimal_determinants(df, columns).collect()} == plain_determinants(rows, columns)
    assert determinants.minimal_determinants(df.limit(0), columns).count() == 0


def test_a_new_day_leaves_earlier_spans_alone(spark):
    pick = random.Random(4)
    days = [datetime.date(2026, 7, k) for k in (1, 2, 5, 6)]
    log = [(pick.choice([1, 2, None]), pick.choice("abcdef"), day) for day in days for _ in range(12)]
    path = tempfile.mkdtemp(prefix="reach-") + "/store"
    for k, day in enumerate(days):
        reach.add_day(spark.createDataFrame([r[:2] for r in log if r[2] == day], "campaign_id int, user string"), day, path, first=k == 0)
        known = days[:k + 1]
        want = set()
        for first, last in combinations([*known, *known], 2):
            for campaign in {r[0] for r in log}:
                users = [r[1] for r in log if r[0] == campaign and first <= r[2] <= last]
                want |= {(campaign, first, last, len(users), len(set(users)))} if users else set()
        assert {tuple(r) for r in reach.reach(spark, path).collect()} == want


def test_returning_users(spark):
    """Exact for few users, within five percent of all users of both days for many."""
    days = [datetime.date(2026, 7, k) for k in (1, 2, 4)]
    few = [{"a", "b", "c"}, {"b", "c", "ü"}, {"x"}]
    many = [set(range(0, 60_000)), set(range(30_000, 120_000)), set(range(500))]
    for users, allowed in ((few, 0), (many, 0.05)):
        rows = [(day, str(u)) for day, own in zip(days, users) for u in own]
        found = reach.returning(reach.summarise_users(spark.createDataFrame(rows + rows[:50], "day date, user string"))).collect()
        assert len(found) == 3
        for r in found:
            a, b = users[days.index(r["day"])], users[days.index(r["later_day"])]
            for name, exact, scale in (("users_day", len(a), len(a)), ("users_later", len(b), len(b)), ("users_both", len(a & b), len(a | b))):
                assert abs(r[name] - exact) <= allowed * scale, (r, name, exact)


@pytest.mark.parametrize("gap", [0, 5, 1800])
def test_sessions_equal_a_plain_walk_through_each_user(spark, gap):
    """One very frequent user, rows of the same second, a pause of exactly the gap, rows without a time."""
    pick = random.Random(gap)
    rows = [("often", pick.randrange(60 * (gap + 1)), pick.choice([1, 2, 3, None]), pick.choice([0, 1, None])) for _ in range(400)]
    rows += [("b", 100, 1, 1), ("b", 100 + gap, 1, 0), ("b", 101 + 2 * gap, 2, 1), ("b", None, 2, None), ("ü", 0, None, None)]
    want = set()
    for user in {r[0] for r in rows}:
        visits = [[r for r in rows if r[0] == user and r[1] is None]]
        for r in sorted((r for r in rows if r[0] == user and r[1] is not None), key=lambda r: r[1]):
            if not visits[-1] or visits[-1][-1][1] is None or r[1] - visits[-1][-1][1] > gap:
                visits.append([])
            visits[-1].append(r)
        want |= {(user, v[0][1], v[-1][1], len(v), sum(r[3] is not None for r in v), sum(r[3] == 1 for r in v),
                  len({r[2] for r in v} - {None})) for v in visits if v}
    log = spark.createDataFrame(rows, "user_key string, time bigint, adid bigint, click int").selectExpr("*", "click is not null as is_train")
    assert {tuple(r) for r in users.sessions(log.repartition(3), gap).collect()} == want
