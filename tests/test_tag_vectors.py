"""Tag vectors: complete, finite, and closer for tags that share impressions."""

import numpy as np
from clickscope.plans import tags


def test_tags_of_one_impression_are_closer_than_chance(spark, sf001):
    vectors = {r["token"]: np.array(r["vector"]) for r in tags.tag_vectors(spark, sf001).collect()}
    assert set(vectors) == {r["token"] for r in tags.token_vocabulary(spark, sf001).collect()}
    assert all(len(v) == 32 and np.isfinite(v).all() for v in vectors.values())
    unit = {t: v / max(np.linalg.norm(v), 1e-12) for t, v in vectors.items()}
    rows = tags.labelled_tags(spark, sf001).selectExpr(
        "array_distinct(regexp_extract_all(lower(user_tags), '[\\\\p{L}\\\\p{N}_]{2,}', 0)) AS t").where("size(t) > 1").collect()
    rows = [np.array([unit[t] for t in r["t"]]) for r in rows]
    # Mean cosine of all pairs in a row, and of tokens drawn from neighbouring rows of the shuffled list.
    same = np.mean([((m.sum(0) ** 2).sum() - len(m)) / (len(m) * (len(m) - 1)) for m in rows])
    order = np.random.default_rng(1).permutation(len(rows))
    other = np.mean([rows[a].mean(0) @ rows[b].mean(0) for a, b in zip(order, np.roll(order, 1))])
    assert same > other
