"""Secret scan, page text, pseudonyms, packing, mixing and toxicity."""

import base64
import gzip
import os
import random
import re
import time
import zlib
from datetime import date
from urllib.parse import quote

import numpy as np
import pytest
import zstandard

from compraflow.llm import html_text, mixing, packing, pseudonyms, secret_scan, toxicity

SCHEMA = "doc_id long, text string, source string, n_chars long, size string, findings string"


def documents(spark, texts, sources=None):
    return spark.createDataFrame([(i, t, sources[i] if sources else "s", 0, "x", "y") for i, t in enumerate(texts)], SCHEMA)


# The credentials below are made up for these tests.
SECRET = "password=abcd1234efgh"


@pytest.mark.parametrize(
    ("hidden", "depth"),
    [
        (quote(SECRET, safe=""), 1),
        ("".join(f"\\u{ord(c):04x}" for c in SECRET), 1),
        (base64.b64encode(SECRET.encode()).decode(), 1),
        (base64.b64encode(gzip.compress(SECRET.encode())).decode(), 1),
        (base64.b64encode(base64.b64encode(quote(SECRET, safe="").encode())).decode(), 3),
    ],
)
def test_encoded_secrets_are_found_where_they_lie(hidden, depth):
    text = f"año 2024: {hidden} end"
    (found,) = secret_scan.find_in_text(text)
    assert found[0] == "assign" and found[3] == depth
    assert text.index(hidden) == found[1] and found[2] <= text.index(hidden) + len(hidden)
    assert secret_scan.masked(text).startswith("año 2024: [assign]")


@pytest.mark.parametrize("packed", [bytes, gzip.compress])
def test_every_copy_of_an_encoded_secret_is_found(packed):
    hidden = base64.b64encode(packed(SECRET.encode())).decode()
    text = f"first {hidden} then {hidden} end"
    assert len(secret_scan.find_in_text(text)) == 2
    assert re.fullmatch(r"first \[assign\]=* then \[assign\]=* end", secret_scan.masked(text))


def wrapped(raw):
    return base64.encodebytes(raw).decode().strip()


# Random bytes keep the compressed data longer than a line.
NOISE = random.Random(3).randbytes(150)


@pytest.mark.parametrize(
    "hidden",
    [
        base64.b64encode(b"token=abcdefgh").decode(),
        base64.b64encode(f"contrase\xf1a {SECRET}".encode("latin-1")).decode(),
        base64.b64encode(SECRET.encode("utf-16")).decode(),
        base64.b64encode(SECRET.encode("utf-16-be")).decode(),
        base64.b64encode(bytes(range(32)) + SECRET.encode() + b"\0").decode(),
        *["/key-"[:n] + base64.b64encode(pack(SECRET.encode())).decode() for n in (1, 2, 3, 5) for pack in (bytes, gzip.compress, zlib.compress, zstandard.compress)],
        *[wrapped(pack(NOISE + b" " + SECRET.encode())) for pack in (bytes, gzip.compress, zlib.compress, zstandard.compress)],
        wrapped(NOISE + SECRET.encode()).replace("\n", "\\n"),
    ],
)
def test_base64_is_scanned_whatever_it_holds_and_however_it_is_set(hidden):
    text = f"see {hidden}\nnext line"
    (found,) = secret_scan.find_in_text(text)
    assert found[0] == "assign" and 4 <= found[1] < found[2] <= 4 + len(hidden)


def test_plain_secrets_and_odd_texts(spark):
    texts = [None, "", f"x {SECRET}", "PASSWD : 'short' token=secret=abcdefgh1", "AKIA" + "B" * 11, "AKIA" + "B" * 12, "0" * 31, "a" * 32, "%%% %zz \\u12 \\ud800 %ff", "toKen=abcdefgh1", "z" * 300_000]
    found = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in secret_scan.find_secrets(documents(spark, texts)).collect()}
    assert {i: f for i, f in found.items() if f} == {2: [("assign", 2, 23)], 3: [("assign", 17, 39)], 5: [("access", 0, 16)], 7: [("hex", 0, 32)], 9: [("assign", 0, 15)]}
    masked = {r.doc_id: r for r in secret_scan.mask_secrets(documents(spark, texts)).collect()}
    assert masked[0].text is None and masked[2].text == "x [assign]" and masked[2].n_chars == 10


def test_article_of_a_page_with_furniture(spark):
    page = """<!doctype html><html><head><title>T</title><script>var a="<p>x</p>";</script></head><body>
    <header>Site name</header><nav><ul><li><a href=/>Home</a><li>News</ul></nav><div class="cookie-notice">We use cookies, ok?</div>
    <main><h1>A &amp; B</h1><p>First <b>bo</b>ld,\n\n text.<p>Second&nbsp;one: it goes on, and on.<br>Third line.
    <form><input>Search this</form><div class="comments"><p>Nice read, thanks!</p></div><p>Last one, done.</p></main>
    <aside>More to read, here.</aside><footer>&copy; 2024</footer></body></html>"""
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "plain words", "x"), (5, "u", "<p>" * 3000 + "deep", "x"), (6, "u", "<nav>a</nav>", "x"), (1, "u", page, "x")]
    found = html_text.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert len(found) == 7
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == "A & B First bold, text. Second one: it goes on, and on. Third line. Last one, done."
    assert [texts[i] for i in (2, 3, 4, 5, 6)] == ["", "", "plain words", "deep", ""]


STORY = "<h1>Title here</h1><p>First part, with words.</p><p>Second one, longer, goes on; and on.</p>"
STORY_TEXT = "Title here First part, with words. Second one, longer, goes on; and on."


@pytest.mark.parametrize(
    "page",
    [
        f"<form action=x><input>{STORY}</form>",
        f"<div class='has-sidebar'>{STORY}</div><footer>More</footer>",
        f"<form><div class='social-policy'><div>{STORY}</div></div><div class=menu>Home</div></form>",
        # Many comments don't turn into the article.
        f"<div>{STORY}<div class=comments>{'<p>A comment, rather long, with many marks.</p>' * 40}</div></div>",
    ],
)
def test_the_name_of_a_wrapper_does_not_hide_the_article(page):
    assert html_text.main_text(page) == STORY_TEXT


@pytest.mark.parametrize(
    ("page", "n_chars"),
    [
        ("<div>" * 100_000 + "deep text", 9),
        ("<a " * 300_000, 899_999),
        ("a <b " * 200_000, 999_999),
        ('<a ">" ' * 100_000, 199_999),
        ("<div>" * 50_000 + "</span></p>" * 50_000 + "x", 1),
        ("<!-- " * 200_000, 0),
        ("<a '" * 200_000 + ">t", 1),
    ],
)
def test_malformed_pages_are_read_in_one_pass(page, n_chars):
    start = time.process_time()
    assert len(html_text.main_text(page)) == n_chars
    # Quadratic work would take minutes.
    assert time.process_time() - start < 20


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms_keep_formats_and_links(spark):
    card, mail, phone = "4539 1488 0343 6467", "ana.diaz@mail.example", "+1 (784) 555-9263"
    text = f"{mail}, {card}; {phone} 10.0.0.255 on 2024-02-29."
    docs = documents(spark, [text, f"again {card}", None, "", "1234 5678 9012 3456 and 2024-02-31", "no values " * 20_000])
    found = {r.doc_id: r for r in pseudonyms.pseudonymize(docs, "k").collect()}
    changed = found[0].text
    digits = re.search(r"\d{4} \d{4} \d{4} \d{4}", changed).group()
    assert luhn(digits.replace(" ", "")) and digits != card and found[1].text == f"again {digits}"
    assert re.fullmatch(r"[a-z]{3}\.[a-z]{4}@mail\.example, [\d ]{19}; \+1 \(7\d\d\) \d{3}-\d{4} [\d.]+ on \d{4}-\d\d-\d\d\.", changed)
    assert all(int(o) < 256 for o in re.search(r" (\d+\.\d+\.\d+\.\d+) ", changed).group(1).split("."))
    date.fromisoformat(changed[-11:-1])
    assert found[0].n_replaced == 5 and found[2].text is None and found[3].text == ""
    assert found[4].n_replaced == 0 and found[5].n_replaced == 0 and len(found[5].text) == 200_000
    assert pseudonyms.pseudonymize(docs.limit(1), "other").first().text != changed


def test_cards_next_to_other_numbers_are_replaced(spark):
    # The card number is a usual test number; the numbers around it are made up.
    card = "4111 1111 1111 1111"
    around = ["{} 12/26", "{} 123", "{} 1234", "123 {}", "1234 {}", "order 12345 {} 123", "{} 2024-02-29", "{} 10.0.0.1", "{} {}"]
    texts = [a.format(*[c] * 2) for a in around for c in (card, card.replace(" ", "-"), card.replace(" ", ""))]
    found = {r.doc_id: r for r in pseudonyms.pseudonymize(documents(spark, texts), "k").collect()}
    for i, text in enumerate(texts):
        assert "1111" not in found[i].text and len(found[i].text) >= len(text) - 8, text
        assert found[i].n_replaced == (2 if i >= 18 else 1), text
    assert found[0].text.endswith(" 12/26") and found[3].text.endswith(" 123") and found[12].text.startswith("1234 ")


def test_only_numbers_that_card_networks_issue_are_cards(spark):
    # Usual test numbers of the networks, then a series of years and a number that no network issues, all with a right check digit.
    cards = ["5555 5555 5555 4444", "2221000000000009", "3782 822463 10005", "6011-1111-1111-1117", "3530111333300000"]
    others = ["2002 2003 2004 2005", "7536784127813050"]
    assert all(luhn(re.sub(r"\D", "", n)) for n in cards + others)
    found = {r.doc_id: r for r in pseudonyms.pseudonymize(documents(spark, cards + others), "k").collect()}
    assert [found[i].n_replaced for i in range(7)] == [1] * 5 + [0] * 2
    assert [found[i].text for i in (5, 6)] == others


def test_permutations_hit_every_value_once(spark):
    numbers = spark.range(15 * 7).select(pseudonyms.permuted_number(pseudonyms.F.col("id"), 15, 7, "k").alias("v"))
    assert sorted(r.v for r in numbers.collect()) == list(range(105))
    texts = spark.range(1000).select(pseudonyms.permuted_text(pseudonyms.F.lpad(pseudonyms.F.col("id").cast("string"), 3, "0"), "k").alias("v"))
    assert sorted(r.v for r in texts.collect()) == [f"{i:03}" for i in range(1000)]


def test_token_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder = packing.Encoder(folder)
    rng = random.Random(4)
    parts = ["a", "It's", " ", "  ", "\n", "\t", "\xa0", "ñandú", "中文", "12", "...", "'ll", "\r\n", "🙂", "word", "　", "<|endoftext|>", "<|end"]
    for _ in range(1500):
        text = "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(12)))
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_fills_sequences_within_every_capacity(spark):
    texts = [None, "", "one two", "one two"] + ["word " * (37 * i % 1900) for i in range(300)] + ["long text " * 9000]
    rows = packing.pack_documents(documents(spark, texts).repartition(1), os.environ["TOKENIZER_DIR"]).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert set(pieces) == set(range(len(texts)))
    for doc in pieces.values():
        doc.sort(key=lambda r: r.piece)
        assert [r.start for r in doc] == np.cumsum([0] + [r.length for r in doc[:-1]]).tolist() and all(r.length == 2048 for r in doc[1:])
    for sequence in sequences.values():
        sequence.sort(key=lambda r: r.offset)
        assert [r.offset for r in sequence] == np.cumsum([0] + [r.length for r in sequence[:-1]]).tolist() and sum(r.length for r in sequence) <= 2048
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 2048 + 1


def test_best_fit_keeps_the_smaller_capacities():
    lengths = np.random.default_rng(1).integers(1, 60, 500)
    limits = packing.Capacities(tokens=100, pieces=3, attention=4000)
    sequence, offset = packing.best_fit(lengths, limits)
    for s in set(sequence):
        held = lengths[sequence == s]
        assert held.sum() <= 100 and len(held) <= 3 and (held**2).sum() <= 4000


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    sources = [rng.choice(["a", "b", "b", "b", "b", "c", "é", None]) for _ in range(400)]
    texts = ["w " * rng.randrange(300) for _ in sources]
    texts[:3], sources[:3] = [None, "", "w " * 9000], ["z", "a", "tiny"]
    docs = documents(spark, texts, sources)
    rows = mixing.mix_documents(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_documents(docs).collect()) and len(rows) == 400
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        source = sources[r.doc_id]
        assert r.size == len((texts[r.doc_id] or "").split()) and 0 <= r.taken <= 2 * r.size
        sizes[source], targets[source] = sizes.get(source, 0) + r.size, r.target
        taken[source] = taken.get(source, 0) + r.taken
    names = sorted(s for s in sizes if s is not None) + [None]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    expected, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while True:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > 2 * sizes[s]}
        if not full:
            break
        expected |= {s: 2 * sizes[s] for s in full}
        left, free = left - sum(2 * sizes[s] for s in full), free - full
    expected |= {s: level * weights[s] for s in free}
    for s in names:
        assert targets[s] == pytest.approx(expected[s]) and abs(taken[s] - expected[s]) <= 1
    corpus = mixing.mixed_corpus(docs)
    assert corpus.columns == docs.columns and sum(len(r.text.split()) for r in corpus.collect()) == sum(taken.values())


def test_every_run_of_slots_is_mixed(spark):
    docs = documents(spark, ["w " * 400] * 300, ["a", "b", "c"] * 100)
    sizes = mixing.measured(docs)
    rows = mixing.mix_schedule(sizes, mixing.source_targets(sizes)).collect()
    # By weight a would take half of the mix, but it stops at twice its size.
    shares = {"a": 4 / 9, "b": 5 / 27, "c": 10 / 27}
    last = max(r.slot for r in rows)
    for start in range(0, last - 200, 150):
        window = [r for r in rows if start <= r.slot < start + 150]
        for source, share in shares.items():
            words = sum(r.n_words for r in window if "abc"[r.doc_id % 3] == source)
            assert abs(words / sum(r.n_words for r in window) - share) < 0.04


def test_the_mixed_corpus_keeps_the_order_of_the_slots(spark):
    # Ids are clustered by source, so only the schedule can interleave them.
    docs = documents(spark, [f"w{i} " * 100 for i in range(300)], ["a"] * 100 + ["b"] * 100 + ["c"] * 100)
    corpus = [r.doc_id for r in mixing.mixed_corpus(docs).collect()]
    for start in range(0, len(corpus) - 60, 30):
        assert {i // 100 for i in corpus[start : start + 30]} == {0, 1, 2}
    slots = {r.doc_id: r.first_slot for r in mixing.mix_documents(docs).collect()}
    first = list(dict.fromkeys(corpus))
    assert [slots[i] for i in first] == sorted(slots[i] for i in first)


def test_toxicity_of_held_out_texts(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = toxicity.score_documents(docs, labels).join(labels, "doc_id").where("held_out and toxic is not null").select("score", "toxic").toPandas()
    ranks, toxic = rows.score.rank(), rows.toxic == 1
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.8


def test_toxicity_without_labels_of_both_classes(spark):
    docs, labels = documents(spark, ["some text", None, ""]), "doc_id long, quality int, toxic int"
    for rows, score in (([], 0), ([(0, 1, 0)], 0), ([(1, 1, None)], 0)):
        found = toxicity.score_documents(docs, spark.createDataFrame(rows, labels)).collect()
        assert sorted((r.doc_id, round(r.score, 6), r.predicted) for r in found) == [(i, score, score) for i in range(3)]
    assert toxicity.score_documents(documents(spark, []), spark.createDataFrame([], labels)).collect() == []


@pytest.mark.parametrize("apply", [secret_scan.find_secrets, secret_scan.mask_secrets, mixing.mix_documents, mixing.mixed_corpus, lambda d: pseudonyms.pseudonymize(d, "k"), lambda d: packing.pack_documents(d, os.environ["TOKENIZER_DIR"])])
def test_empty_tables(spark, apply):
    assert apply(documents(spark, [])).collect() == []
