"""The manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from eventlane.llm import manifest


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root and, for every leaf, its siblings from the bottom up."""
    siblings = [[] for _ in leaves]
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for at, (_, below) in enumerate(run):
                for i in below:
                    siblings[i] += [d for k, (d, _) in enumerate(run) if k != at]
        nodes = [(digest(d for d, _ in run), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], siblings


def framed(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("levels", [7, 1])  # blocks of one level make every tree span several rounds
def test_roots_and_proofs_equal_a_plain_tree(spark, levels):
    rows = [(i, "hot", f"text {i}\n") for i in range(30)] + [(40, None, None), (41, None, ""), (None, "é", "x"), (50, "b", "same"), (50, "b", "same"), (50, "b", "other")]
    df = spark.createDataFrame([(*r, "clash") for r in reversed(rows)], "doc_id long, source string, text string, leaf string").repartition(3)
    leaf = manifest.row_digest(df.doc_id, df.source, df.text)
    built = manifest.build_manifest(df, leaf, "source", "doc_id", levels)
    found = built.withColumn("folded", manifest.fold(built.leaf, built.path, built.siblings)).collect()

    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] if row[0] is not None else -1, digest(map(framed, row))))
    ordered = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([d for _, d in sorted(sources[s])]) for s in ordered}
    root, above = tree([trees[s][0] for s in ordered])
    expected = [
        (leaf, trees[s][0], root, "".join(own + above[n]), root)
        for n, s in enumerate(ordered)
        for (_, leaf), own in zip(sorted(sources[s]), trees[s][1])
    ]
    assert sorted((r.leaf, r.subroot, r.root, r.siblings, r.folded) for r in found) == sorted(expected)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    df = spark.range(20).selectExpr("id", "'one' AS source", "concat('a\n', id) AS text")
    built = manifest.build_manifest(df, manifest.row_digest(df.id, df.text), "source", "id")
    changed = manifest.row_digest(built.id, F.upper("text"))
    assert built.where(manifest.fold(built.leaf, built.path, built.siblings) != built.root).isEmpty()
    assert built.where(manifest.fold(changed, built.path, built.siblings) == built.root).isEmpty()


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    df = spark.range(1).selectExpr("id", "'s' AS source")
    only = manifest.build_manifest(df, manifest.row_digest(df.id), "source", "id").first()
    assert (only.leaf, only.siblings) == (only.root, "") and only.leaf == only.subroot
    assert manifest.build_manifest(df.limit(0), manifest.row_digest(df.id), "source", "id").isEmpty()
