"""Line deduplication against a search through all runs. All texts are made up."""

from __future__ import annotations

import random

from ledgerline.llm.repeated_lines import without_repeated_lines


def expected_lines(documents, min_words):
    """``{doc_id: remaining lines}``: removes every line of a run that has enough words and begins earlier too."""
    lines = [(doc_id, k, line) for doc_id, text in sorted(documents) for k, line in enumerate(text.split("\n")) if line.strip()]
    removed, seen = set(), set()
    for a in range(len(lines)):
        run, words = (), 0
        for b in range(a, len(lines)):
            if lines[b][0] != lines[a][0]:
                break
            run, words = (*run, lines[b][2]), words + len(lines[b][2].split())
            if words >= min_words and run in seen:
                removed.update((lines[a][0], k) for k in range(lines[a][1], lines[b][1] + 1))
        for b in range(a + 1, len(lines) + 1):
            seen.add(tuple(line for _, _, line in lines[a:b]))
            if b < len(lines) and lines[b][0] != lines[a][0]:
                break
    return {doc_id: [line for k, line in enumerate(text.split("\n")) if (doc_id, k) not in removed] for doc_id, text in documents}


def test_repeated_runs_go_and_short_lines_stay(spark):
    random.seed(4)
    pool = [" ".join(random.choices("abcdefgh", k=random.choice((1, 2, 3, 6, 12)))) for _ in range(25)] + [""]
    documents = []
    for doc_id in range(60):
        lines = random.choices(pool, k=random.randint(1, 6))
        if documents and random.random() < 0.6:
            source = random.choice(documents)[1].split("\n")
            start = random.randrange(len(source))
            lines[1:1] = source[start:start + random.randint(1, 12)]
        documents.append((doc_id, "\n".join(lines)))
    rows = without_repeated_lines(spark.createDataFrame(
        [(doc_id, text, "x", 1) for doc_id, text in documents], "doc_id long, text string, removed string, lines int"), 10).collect()
    expected = expected_lines(documents, 10)
    assert {r["doc_id"]: r["text"].split("\n") for r in rows} == {k: v or [""] for k, v in expected.items()}
    texts = dict(documents)
    assert all(r["removed_lines"] == len(texts[r["doc_id"]].split("\n")) - len(expected[r["doc_id"]]) for r in rows)
    assert {(r["removed"], r["lines"]) for r in rows} == {("x", 1)}


def test_odd_rows(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    documents = [(1, None), (2, ""), (3, "\n\n"), (4, passage), (4, passage), (5, f"first\n{passage}\nlast"), (None, passage), (7, passage * 5000)]
    rows = without_repeated_lines(spark.createDataFrame(documents, "doc_id long, text string")).collect()
    found = sorted(((r["doc_id"] or 0, r["text"], r["removed_lines"]) for r in rows), key=str)
    assert found == sorted([(0, passage, 0), (1, None, 0), (2, "", 0), (3, "\n\n", 0), (4, "", 1), (4, "", 1), (5, "first\nlast", 1), (7, passage * 5000, 0)], key=str)
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
