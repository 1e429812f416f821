import itertools
import random
import re

from herdline.llm import filter_audit
from tests.llm.texts import WORD, odd_texts, prose


def _fails(rows):
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        failed = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and first[text] < doc_id,
        }
        out.append({name for name, bad in failed.items() if bad})
    return out


def _expected(rows, labels):
    failed = _fails(rows)
    audit = {}
    for part in {source or "" for *_, source in rows}:
        mine = [(doc_id, f) for (doc_id, _, source), f in zip(rows, failed) if (source or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                shapley[name] += len(removed)
                audit[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in f for _, f in mine) - len(removed), sum(f == {name} for _, f in mine),
                    *(sum(labels.get(i, (0, 0))[k] == 1 for i, _ in removed) for k in (0, 1)),
                ]
        for (where, order, step), values in audit.items():
            if where == part:
                values.append(shapley[order[step - 1]])
    return {place: tuple(values) for place, values in audit.items()}


def _write(spark, folder, rows, labels):
    docs = spark.createDataFrame([(*r, "id", "A", 1) for r in rows], "doc_id bigint, text string, source string, id string, A string, failed int")
    docs.write.parquet(f"{folder}/documents.parquet")
    flags = [(i, *map(int, x)) for i, x in labels.items()]
    spark.createDataFrame(flags, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_audit_equals_filtering_in_every_order(spark, tmp_path):
    rng = random.Random(7)
    texts = odd_texts() + [prose(rng, n, vocabulary) for n in (20, 60, 90) for vocabulary in (15, 3000)]
    texts += [texts[-1] + " & more", texts[-1].upper(), "A", "a", texts[-1], texts[-1], "café " * 3 + texts[-1]]
    rows = [(i, t, (None, "", "s1", "s2")[i % 4]) for i, t in enumerate(texts * 2)]
    rows += [rows[9], rows[9], (None, texts[-1], "s1"), (None, "no id", "s3")]
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 30, 2)}
    got = filter_audit.document_filter_audit(spark, _write(spark, tmp_path, rows, labels))
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in columns) for r in got.collect()}
    assert got.count() == 4 * 600
    assert found == _expected(rows, labels)


def test_audit_of_no_documents_is_empty(spark, tmp_path):
    assert filter_audit.document_filter_audit(spark, _write(spark, tmp_path, [], {})).isEmpty()
