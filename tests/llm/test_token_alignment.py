"""Token alignment against a pair-by-pair comparison; the texts are made up for the test."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from compraflow.llm import token_alignment

TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "Adjudicación directa nº 45/2023, según Ley\n\n  con  espacios ",
    "übermäßig 中文字 \U0001f600\U0001f600 é",
    "<|endoftext|> </s> <unk> [INST]",
    "lower▁line",
    "",
    None,
    " ",
    "a",
    "The quick brown fox jumps over the lazy dog.",
    "word " * 3000 + "end",
    "\x00\x01\t",
]


def _tokens(tokenizer_dir, text):
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    known = token_alignment.tokenizers(tokenizer_dir)
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    return [(i, known.tokens_a[i].as_py()) for i in ids_a], [(i, known.tokens_b[i].as_py()) for i in ids_b]


def _spans(tokens):
    end = 0
    for token, spelt in tokens:
        yield token, end, end + len(spelt)
        end += len(spelt)


def _expected(tokenizer_dir, texts):
    rows, counts = [], Counter()
    for text in texts:
        a, b = _tokens(tokenizer_dir, text) if text else ([], [])
        if b"".join(s for _, s in a) != b"".join(s for _, s in b) or (text and b"".join(s for _, s in a) != (" " + text).encode()):
            a, b = [], []
        a, b = list(_spans(a)), list(_spans(b))
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [
            ",".join(str(x) for x, _, e in a if start < e <= end) + "|" + ",".join(str(y) for y, _, e in b if start < e <= end)
            for start, end in zip([0, *ends], ends)
        ]
        counts.update(links)
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    return [
        (a, b, g, len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links), digest)
        for a, b, g, links, digest in rows
    ]


@pytest.mark.parametrize("block_bytes", [1, 4_000_000])
def test_alignment_equals_comparing_all_tokens(spark, monkeypatch, block_bytes):
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    texts = [t if t is None or len(t) < 5000 else t[-1500:] for t in TEXTS]
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    rows = token_alignment.align_tokenizers(docs, tokenizer_dir).orderBy("doc_id").collect()
    got = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows]
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert got == _expected(tokenizer_dir, texts)


def test_lanes_change_nothing():
    rng = np.random.default_rng(3)
    sizes = [1, 40, 3000, 7]
    ends_a, ends_b, first_a, start = [], [], [], 0
    for size in sizes:
        first_a.append(sum(map(len, ends_a)))
        for ends, share in ((ends_a, 0.4), (ends_b, 0.3)):
            inner = np.nonzero(rng.random(size - 1) < share)[0] + 1
            ends.append(start + np.append(inner, size))
        start += size
    a, b = np.concatenate(ends_a), np.concatenate(ends_b)
    results = [token_alignment.merge_tokens(a, b, np.array(first_a), lane) for lane in (1, 5, 10**6)]
    links = [sorted(zip(r[0].tolist(), r[1].tolist())) for r in results]
    assert links[0] == links[1] == links[2]
    assert all((r[2] == results[0][2]).all() and (r[3] == results[0][3]).all() for r in results)
    assert a[results[0][2]].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokenizers(docs, os.environ["TOKENIZER_DIR"]).count() == 0
