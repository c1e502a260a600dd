"""The Merkle manifest against trees built one by one, on small made-up rows."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricefold.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root of a tree, and for each node the digests beside its path."""
    proofs = [[] for _ in nodes]
    level = [(digest, [i]) for i, digest in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for first in range(0, len(level), 8):
            run = level[first : first + 8]
            for place, (_, members) in enumerate(run):
                for i in members:
                    proofs[i] += [d for at, (d, _) in enumerate(run) if at != place]
            above.append((h(*[d for d, _ in run]), [i for _, members in run for i in members]))
        level = above
    return level[0][0], proofs


def value(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def expected(rows):
    """``(id, leaf, subroot, root, proof digest)`` of rows ``(id, lang, text)``."""
    trees = {}
    for r in rows:
        trees.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, h(*map(value, r)), r))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = [climb([x[2] for x in sorted(trees[lang], key=lambda x: x[:3])]) for lang in langs]
    root, tops = climb([subroot for subroot, _ in built])
    return Counter(
        (x[3][0], x[2], subroot, root, h(*proof, *top))
        for lang, (subroot, proofs), top in zip(langs, built, tops)
        for x, proof in zip(sorted(trees[lang], key=lambda x: x[:3]), proofs)
    )


def leaves(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    return docs.select("doc_id", "lang", merkle.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")).alias("leaf"), F.lit(1).alias("node"))


MANY = [(i, "en" if i % 4 else "dé", f"text {i} é") for i in range(600)]
CASES = {
    "empty table": [],
    "one row": [(1, "en", "a")],
    "one full run": [(i, None, "") for i in range(8)],
    "one language": [(i, "en", None) for i in range(70)],
    "a lone leaf among trees": MANY + [(1000, "x", "only")],
    "more languages than a run holds": [(i, f"l{i % 23}", "t") for i in range(99)],
    "nulls, an empty language and repeated rows": MANY[:70] + MANY[:9] + [(None, "en", "n"), (None, None, None), (5, "", "e"), (5, "en", "other")],
}


@pytest.mark.parametrize("case", CASES)
def test_manifest_equals_trees_built_one_by_one(spark, case):
    found = merkle.manifest(leaves(spark, CASES[case]), "lang", "doc_id")
    assert found.columns == ["doc_id", "lang", "leaf", "node", "subroot", "root", "steps"]
    rows = found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("steps")).alias("proof"), merkle.folded(F.col("leaf"), F.col("steps")).alias("folded")).collect()
    assert Counter(tuple(r)[:5] for r in rows) == (expected(CASES[case]) if CASES[case] else Counter())
    assert all(r["folded"] == r["root"] for r in rows)


def test_a_changed_row_leads_to_another_root(spark):
    found = merkle.manifest(leaves(spark, MANY), "lang", "doc_id")
    changed = merkle.folded(merkle.row_digest(F.col("doc_id"), F.col("lang"), F.lit("changed")), F.col("steps"))
    assert found.where(changed == F.col("root")).isEmpty()
