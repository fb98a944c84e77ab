"""The Merkle manifest against folding lists of digests in plain Python."""

import hashlib
import random
import zlib

import pytest

from martlet.llm.merkle_manifest import document_proofs

DOCS = "doc_id long, text string, lang string, source string, n_chars int, root string, tree long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def fold(nodes):
    """The top of a list of digests, and each one's siblings before and after it."""
    proofs = [[] for _ in nodes]
    owners = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                around = ("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k))
                for i in owners[k]:
                    proofs[i].append(around)
        owners = [[i for k in run for i in owners[k]] for run in runs]
        nodes = [sha("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    sources = {}
    for row in sorted(rows, key=lambda r: r[0]):
        sources.setdefault(row[3], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: fold([leaf(*row) for row in sources[s]]) for s in order}
    root, above = fold([trees[s][0] for s in order])
    result = {}
    for s, upper in zip(order, above):
        for row, lower in zip(sources[s], trees[s][1]):
            doc_id, text, lang, source, n_chars = row
            if zlib.crc32(str(doc_id).encode()) % 2 == 0 and text is not None:
                text = text.replace("\n", "")
            node = leaf(doc_id, text, lang, source, n_chars)
            for before, after in lower + upper:
                node = sha(before + node + after)
            proof = sha("".join(before + after for before, after in lower + upper))
            result[doc_id] = (leaf(*row), trees[s][0], root, proof, node, node == root)
    return result


@pytest.mark.parametrize("sizes", [(1,), (2, 1), (3, 4, 243, 244, 1500), (1,) * 300])
def test_proofs_equal_folding_by_hand(spark, tmp_path, sizes):
    rng = random.Random(9)
    texts = [None, "", "\n", "a\nb", "é\n😀", "plain"]
    rows = []
    for number, size in enumerate(sizes):
        source = None if number == 1 else f"é{number}"
        rows += [(None, rng.choice(texts), rng.choice([None, "en"]), source, rng.choice([None, 7])) for _ in range(size)]
    ids = rng.sample(range(10 * len(rows)), len(rows))
    rows = [(doc_id, *row[1:]) for doc_id, row in zip(ids, rows)]
    spark.createDataFrame([(*row, "x", 5) for row in rows], DOCS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in document_proofs(spark, str(tmp_path)).collect()}
    assert got == expected(rows)


def test_repeated_rows_and_rows_without_id(spark, tmp_path):
    rows = [(1, "a\n", "en", "s", 2)] * 3 + [(None, "b", None, None, None)] * 2 + [(None, None, None, None, None)]
    spark.createDataFrame([(*row, "x", 5) for row in rows], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_proofs(spark, str(tmp_path)).collect()
    assert len(got) == 6 and len({r["root"] for r in got}) == 1
    assert [r["verified"] for r in got if r["doc_id"] is None] == [True] * 3


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_proofs(spark, str(tmp_path)).count() == 0
