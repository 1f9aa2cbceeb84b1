"""Token groups of two tokenizers against a walk over both token lists, one byte end at a time."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from martworks.llm import token_alignment as module

#: Made up for this test: several scripts, control strings, odd spaces, copies and a text that one tokenizer changes.
TEXTS = [
    "The quick brown fox isn't quick.", "The quick brown fox isn't quick.", None, "", " ", "a ", "  two  spaces \n\n and\tmore  ", "naïve café 中文字 🙂🙂 <|endoftext|> <s> </s>",
    "odd ▁ mark", "x" * 3000, "The fox " * 2000, " no break  wide", "0x00FF == 255;\r\n", "é e ́",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def expected(files, texts=TEXTS) -> list[tuple]:
    contents = [open(f, "rb").read() for f in files]
    (encode_a, bytes_a), (encode_b, bytes_b) = module.byte_level(contents[0]), module.pieces(contents[1])
    rows, linked = [], []
    for text in texts:
        groups, full = [], f" {text}".encode()
        a, b = (encode_a([text])[0], encode_b([text])[0]) if text else ([], [])
        if text and b"".join(bytes_a[k] for k in a) == full == b"".join(bytes_b[k] for k in b):
            left, right, end_a, end_b = [], [], 0, 0
            rest_a, rest_b = a[::-1], b[::-1]
            while rest_a or rest_b:
                if end_a <= end_b:
                    left.append(rest_a.pop())
                    end_a += len(bytes_a[left[-1]])
                else:
                    right.append(rest_b.pop())
                    end_b += len(bytes_b[right[-1]])
                if end_a == end_b:
                    groups.append((left, right))
                    left, right = [], []
        links = [(x, y) for left, right in groups for x in left for y in right]
        written = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        rows.append((len(a) if groups else 0, len(b) if groups else 0, len(groups), len(links), hashlib.sha256(written.encode()).hexdigest() if groups else ""))
        linked.append(links)
    weight = Counter(pair for links in linked for pair in set(links))
    most: dict[int, int] = {}
    for (left, _), count in weight.items():
        most[left] = max(count, most.get(left, 0))
    return [(*r[:4], sum(weight[p] == most[p[0]] for p in ps), sum(weight[p] for p in ps), r[4]) for r, ps in zip(rows, linked)]


def test_groups_links_and_weights(spark, files):
    docs = spark.createDataFrame([(k, t, "s", 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, id string, pairs int").repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in module.align_tokens(docs, *files).collect()}
    want = expected(files)
    assert [got[k] for k in range(len(TEXTS))] == want
    assert want[8] == (0, 0, 0, 0, 0, 0, "") and want[7][0] > 0


def test_white_space_at_the_end_of_a_text_stays_apart_from_the_next_text(spark, files):
    #: Made up for this test; both tokenizers give every one of these texts back.
    texts = ["fox  ", "a fox", "the 1's  .     ", "  fox", "end\n", "   one", "end\n\n ", "\n two", "last ", "fox the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: tuple(r)[1:] for r in module.align_tokens(docs, *files).collect()}
    assert [got[k] for k in range(len(texts))] == expected(files, texts)
    assert all(row[0] for row in got.values())


def test_large_groups_are_counted_whole(monkeypatch):
    a, b, cuts = np.array([1, 2, 1, 1, 7]), np.array([5, 5, 6, 8]), (np.array([4, 5]), np.array([3, 4]))
    found = []
    for limit in (module.LARGE_GROUP, 3):
        monkeypatch.setattr(module, "LARGE_GROUP", limit)
        count = Counter()
        for owner, pair, times in zip(*module.linked_pairs(a, b, *cuts, np.array([0, 1]))):
            count[int(owner), int(pair) >> 32, int(pair) & 0xFFFFFFFF] += int(times)
        found.append(count)
    assert found[0] == found[1] == {(0, 1, 5): 6, (0, 1, 6): 3, (0, 2, 5): 2, (0, 2, 6): 1, (1, 7, 8): 1}


def test_no_documents(spark, files):
    assert module.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
