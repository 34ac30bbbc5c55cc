"""The text operators on small made-up rows: brute-force results, exact round trips and odd rows."""

import base64
import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from haulage.llm import (
    byte_bpe, fingerprints, html_text, language_id, lattice_lm, quality_classifier, quality_rules, simhash_dedup, token_matrices, vector_packing,
)
from haulage.llm.pieces import SPLIT_PATTERN, cuts

random.seed(5)
WORDS = {"en": "the of and river stone walked under bright morning while house reading".split(),
         "de": "der und nicht straße über morgen schöne haus während lesen große fluss".split()}


def prose(lang: str, n: int) -> str:
    return " ".join(random.choice(WORDS[lang]) + random.choice(["", "", ",", ".\n"]) for _ in range(n))


# Made up for the tests: prose, copies, near copies, repeated ids and rows, nulls, empty and long texts.
BASE = prose("en", 300)
ROWS = [(i, prose("en" if i % 3 else "de", 20 + 9 * i), "en" if i % 3 else "de") for i in range(40)] + [
    (100, BASE, "en"), (101, BASE, None), (102, BASE + " end", "en"), (102, BASE + " end", "en"), (103, None, None), (None, "no id here", "en"),
    (104, "", "en"), (105, "x" * 5000, "en"), (106, "it's we'll   \t\n  1234 漢字😀", "en"), (107, prose("de", 4000), "de")]


@pytest.fixture(scope="module")
def table(docs):
    return docs(ROWS)


@pytest.fixture(scope="module")
def empty(docs):
    return docs([])


def bpe():
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_bpe.codec(byte_bpe.vocabulary_path()).ranks, special_tokens={})


def test_every_operator_takes_an_empty_table(empty):
    for run in (fingerprints.fingerprint_edits, byte_bpe.round_trip, vector_packing.pack, token_matrices.matrices, simhash_dedup.near_duplicates,
                simhash_dedup.keep_one, quality_rules.measure, quality_rules.keep_good, language_id.predict, language_id.keep_known,
                quality_classifier.classify, lattice_lm.score_texts):
        assert run(empty).count() == 0, run


def test_byte_bpe_equals_the_library():
    signs = "ab 's t're ll d''’ \n\n\t  12½ée漢😀!?.\xa0\x85\x1c　"
    texts = ["".join(random.choices(signs, k=random.randint(0, 30))) for _ in range(3000)] + ["x" * 3000, "ab" * 900 + "!!" * 700, ""]
    own, ids = bpe(), byte_bpe.Codec(byte_bpe.vocabulary_path())
    got, counts = ids.encode(texts)
    for text, part in zip(texts, np.split(got, np.cumsum(counts)[:-1])):
        assert part.tolist() == own.encode_ordinary(text)
        assert ids.decode(part) == text.encode()


def test_every_character_is_classed_as_the_library_does():
    own, ids = bpe(), byte_bpe.Codec(byte_bpe.vocabulary_path())
    texts = ["".join(f"{chr(c)}'s" for c in range(first, first + 256)) for first in range(0, 0x110000, 256) if not 0xD800 <= first < 0xE000]
    got, counts = ids.encode(texts)
    for text, part in zip(texts, np.split(got, np.cumsum(counts)[:-1])):
        assert part.tolist() == own.encode_ordinary(text), hex(ord(text[0]))


def test_round_trip_digests(table):
    found = Counter(tuple(r) for r in byte_bpe.round_trip(table).collect())
    want = Counter()
    for i, text, _ in ROWS:
        ids = bpe().encode_ordinary(text or "")
        want[i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert found == want


def test_fingerprints_follow_edits(table):
    rows = fingerprints.fingerprint_edits(table).collect()
    order = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    texts = [r[1] or "" for r in order]
    want = Counter((r[0], hashlib.sha256(fingerprints.edited(a, b).encode()).hexdigest()) for r, a, b in zip(order, texts, texts[1:] + texts[:1]))
    assert Counter((r.doc_id, r.edited_sha256) for r in rows) == want
    a, b = "one two three\nfour five six", "seven eight nine"
    both = fingerprints.text_form(fingerprints.vector(a + "\n" + b))
    assert both == fingerprints.text_form(fingerprints.vector(b + "\n" + a))
    assert fingerprints.combine(both, fingerprints.text_form(fingerprints.vector(b)), -1) == fingerprints.text_form(fingerprints.vector(a))


def test_likeness_of_long_lines_and_repetitive_texts():
    words = ["".join(random.choices("abcdefghij", k=5)) for _ in range(600)]
    own = fingerprints.vector(" ".join(words))
    for place in (0, 1, 300):
        assert fingerprints.likeness(own, fingerprints.vector(" ".join([*words[:place], "added", *words[place:]]))) > 0.9
        assert fingerprints.likeness(own, fingerprints.vector(" ".join(words[:place] + words[place + 1:]))) > 0.9
    assert abs(fingerprints.likeness(own, fingerprints.vector(" ".join(words[300:]))) - 0.5 ** 0.5) < 0.15
    for count in (32_768, 40_000, 70_000):
        a, b = (fingerprints.vector("\n".join([line] * count)) for line in ("one line", "other line"))
        assert not np.array_equal(a, b) and fingerprints.likeness(a, b) < 0.5


def test_fingerprint_columns_equal_single_texts(table):
    order = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    texts = [r[1] or "" for r in order]
    want = Counter()
    for row, text, following in zip(order, texts, texts[1:] + texts[:1]):
        own, after, other = (fingerprints.vector(x) for x in (text, fingerprints.edited(text, following), following))
        want[row[0], len(text), fingerprints.text_form(own), fingerprints.text_form(after), fingerprints.likeness(own, after), fingerprints.likeness(own, other)] += 1
    rows = fingerprints.fingerprint_edits(table).collect()
    assert Counter((r.doc_id, r.n_chars, r.fingerprint, r.edited_fingerprint, r.near_edited, r.near_next) for r in rows) == want


def test_runs_of_documents_are_joined_at_their_ends(table):
    dealt = fingerprints.with_next(table, run_bytes=3000).collect()
    assert len({r.run for r in dealt}) > 5
    assert sum(not r.extra for r in dealt) == len(ROWS)


def test_packing_loses_nothing(table):
    rows = vector_packing.pack(table).collect()
    hf = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    hf.encode_special_tokens = True
    want = Counter()
    for i, text, _ in ROWS:
        ids = np.array(hf.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want.update((i, k, a, n, zlib.crc32(ids[a:a + n].tobytes())) for k, (a, n) in enumerate(cuts(len(ids))))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048 and len(ends) <= math.ceil(sum(ends.values()) / 2048) + 1


@pytest.mark.parametrize("measure", ["norm", "dot"])
def test_every_capacity_holds(measure):
    lengths = np.array([random.randint(1, 100) for _ in range(300)])
    sequence, _ = vector_packing.vector_best_fit(lengths, 100, documents=3, attention=9000 + 1000, measure=measure)
    for s in set(sequence.tolist()):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 3 and (own ** 2).sum() <= 10000


def test_matrices_hold_the_documents(table):
    parts = {}
    for r in token_matrices.matrices(table).collect():
        ids, places = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.positions, "<u2")
        assert len(ids) == 2048 and r.segment_ends[-1] == r.n_tokens
        for doc, piece, a, b in zip(r.doc_ids, r.pieces, r.segment_ends, r.segment_ends[1:]):
            parts[doc, piece] = ids[a:b].tolist()
            assert places[a:b].tolist() == list(range(b - a))
    for i, text, _ in ROWS:
        assert sum((parts[k] for k in sorted(k for k in parts if k[0] == i)), []) == bpe().encode_ordinary(text or "") + [0] if i is not None else True


def test_trie_join_equals_comparing_all():
    codes = np.unique(np.array([random.choice([7 << 40, 9 << 20]) ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 5))) for _ in range(400)], np.uint64))
    least = list(range(len(codes)))
    for _ in codes:
        for i, c in enumerate(codes):
            least[i] = min(least[j] for j in np.flatnonzero(np.bitwise_count(codes ^ c) <= 4))
    assert simhash_dedup.trie_links(codes, np.array([0, len(codes)])).tolist() == least


def test_near_duplicates_and_one_of_each(table):
    found = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(table).collect()}
    assert found[101] == found[102] == 100 and found[104] == found[103] == 103 and found[7] == 7
    kept = simhash_dedup.keep_one(table)
    assert kept.columns == table.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({c: 1 for c in found.values()})


def test_quality_rules(table):
    assert quality_rules.repeated_words(b"a b c a b c d".split()) == 6 and quality_rules.repeated_words(b"a b".split()) == 0
    assert quality_rules.judge("a b\n\na b\nc #") == (6, 6, 1, 1, 0, True, False)
    assert not quality_rules.judge("Buy this now today friend. " * 80)[6]
    assert quality_rules.judge(None)[:6] == (0, 0, 0, 0, 0, True)
    assert quality_rules.measure(table).count() == len(ROWS)


def test_junk_shows_anywhere_in_a_text():
    made = random.Random(3)
    words = ["".join(made.choices("etaoinshrdlucmfwyp", range(18, 0, -1), k=made.randint(2, 8))) for _ in range(3000)]
    clean = " ".join(made.choices(words, [1 / (i + 60) for i in range(3000)], k=3000))
    noise = base64.b64encode(made.randbytes(9000)).decode()  # made up for the test
    for size, junk in ((600, 240), (1900, 800), (4095, 1600), (6143, 2047), (9000, 3400)):
        assert quality_rules.judge(clean[:size])[6], size
        assert not quality_rules.judge(clean[:size - junk] + noise[:junk])[6], size
        assert not quality_rules.judge(noise[:junk] + " " + clean[:size - junk - 1])[6], size
    for size in (256, 257, 511, 512, 5000):
        parts = quality_rules.chunks(bytes(range(256)) * 20, size)
        assert {len(x) for x in parts} == {size} and parts[-1][-1] == 255


def test_language(table):
    rows = language_id.predict(table).collect()
    known = {i: lang for i, _, lang in ROWS[:40]}
    assert all(r.lang_pred == known[r.doc_id] for r in rows if r.doc_id in known)
    assert {r.lang_pred for r in rows if r.doc_id in (103, 104)} == {"und"}


def test_rare_languages_and_missing_labels(docs):
    greek = "και το να του η θα από ένα σπίτι ποτάμι".split()
    rare = [(2000 + i, " ".join(random.choices(greek, k=900)), "el" if i < 3 else None) for i in range(8)]
    common = [(i, prose("en", 60), "en") for i in range(400)]
    table = docs(common + rare)
    samples = dict(language_id.learn(table, dictionary_bytes=40_000))
    assert len(samples["el"].decode()) > 5000  # few rows share the whole size
    assert {r.lang_pred for r in language_id.predict(table).collect() if r.doc_id >= 2000} == {"el"}
    starts = [text for _, text, _ in common]
    assert any(x not in {text[:len(x)] for text in starts} for x in dict(language_id.learn(table, dictionary_bytes=4000))["en"].decode().split("\n") if len(x) == 20)
    unknown = docs([(i, text, None) for i, text, _ in common[:20]])
    assert language_id.keep_known(unknown).count() == 20 and {r.lang_pred for r in language_id.predict(unknown).collect()} == {"und"}


def test_classifier_tells_made_up_junk_from_prose(docs):
    good = [(i, prose("en", 150), None) for i in range(300)]
    signs = [(1000 + i, " ".join(random.choice(["###", "$$$", "%%|"]) + w for w in prose("en", 150).split()), None) for i in range(60)]
    rows = quality_classifier.classify(docs(good + signs + [(None, None, None), (5, "", None), (6, "word " * 40_000, None)])).collect()
    assert len(rows) == 363 and all(0 <= r.score <= 1 for r in rows)
    kept = {r.doc_id: r.kept for r in rows if r.doc_id not in (None, 5, 6)}
    assert np.mean([kept[i] == (i < 1000) for i in kept]) > 0.98


def test_rules_agree_on_their_accuracy():
    belief = quality_classifier.estimate({"++++": 900, "-+++": 40, "--++": 30, "0000": 10})
    assert belief["++++"] > 0.9 > 0.1 > belief["--++"]


def test_language_model(table):
    weights = lattice_lm.start_weights(byte_bpe.vocabulary_path())
    small = {b"a": math.log(0.5), b"b": math.log(0.25), b"ab": math.log(0.25)}
    assert lattice_lm.forward(b"ab", small)[-1] == pytest.approx(math.log(0.5 * 0.25 + 0.25)) and sum(map(math.exp, weights.values())) == pytest.approx(1)
    counts, texts = Counter(), 0
    for i, text, _ in ROWS:
        if zlib.crc32(str("" if i is None else i).encode()) % 7 != 2:
            counts.update((text or "").encode().lower().split())
            texts += 1
    total, kinds = counts.total() + texts, len(counts) + 1
    want = {i: sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in (text or "").encode().lower().split()) + math.log10((texts + 1) / (total + kinds + 1))
            for i, text, _ in ROWS}
    rows = lattice_lm.score_texts(table).collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        assert r.base_score == pytest.approx(want[r.doc_id]) and r.train_tokens == total and r.score <= 0


def test_known_words_are_scored_over_all_their_segmentations(docs):
    trained = [i for i in range(30) if zlib.crc32(str(i).encode()) % 7 != 2]
    texts = dict(zip(trained, ["the", "xqzjv", "river river", "stone", "walked"]))
    rows = lattice_lm.score_texts(docs([(i, text, "en") for i, text in texts.items()])).collect()
    found = {texts[r.doc_id]: r for r in rows}
    assert all(r.n_known == r.n_tokens for r in rows)
    assert found["the"].base_score == found["xqzjv"].base_score and found["the"].score > found["xqzjv"].score + 1e-3


def test_html_text():
    page = """<html><head><title>No</title></head><body><nav><p>Menu</p></nav><div class="cookie-notice">We use</div><article><h1>A &amp; B</h1>
      <p>First <b>long</b>\n paragraph<br>goes on.<p>Short.<aside>Side</aside><form>Send</form><div class="comments"><p>Reader</p></div></article><footer>End</footer>"""
    assert html_text.main_text(page) == "A & B\nFirst long paragraph goes on.\nShort."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""


def test_short_lines_stay_with_the_prose_around_them():
    long = "A long paragraph of the article. " * 12
    parts = ["A headline of about forty characters", *[long.strip()] * 6, "A short section.", long.strip(), "1", "2", "3", "The end."]
    inner = (f"<h1>{parts[0]}</h1><div>{f'<p>{long}</p>' * 6}</div><section><p>A short section.</p></section><section><p>{long}</p></section>"
             "<table><tr><td>1</td><td>2</td><td>3</td></tr></table><div><p>The end.</p></div>")
    links = "<div><ul>" + "<li><a href='/'>Link</a></li>" * 9 + "</ul></div>"
    for page in (f"<article>{inner}</article>", f"<main>{inner}</main>", f"<div>{inner}</div>", f"<div>{links}<div>{inner}</div>{links}</div>"):
        assert html_text.main_text(f"<html><body>{page}</body></html>").split("\n") == parts
    assert html_text.main_text(f"<body>{links}<h1>Head</h1><div>{f'<p>{long}</p>' * 6}</div>{links}").split("\n") == ["Head", *[long.strip()] * 6]


def test_classes_leave_out_no_article():
    text = "<h1>Head</h1><p>The article.</p>"
    for page in (f'<html class="widget"><body class="has-sidebar">{text}', f'<div class="content with-sidebar">{text}</div>',
                 f'<main id="social">{text}</main>', f'<article class="post comments-open">{text}</article>', f'<article class="menu">{text}</article>',
                 f'<div class="widget"><div id="promo"><article>{text}</article></div></div>', f'<main><div class="related">{text.join(["<article>", "</article>"])}</div>'):
        for marked in ("left-sidebar", "x nav", "share-buttons", "ad-1"):
            assert html_text.main_text(page + f'<div class="{marked}"><p>Other</p></div>') == "Head\nThe article.", (page, marked)
    comments = '<section id="comments"><article class="comment"><p>Reader</p></article></section>'
    assert html_text.main_text(f"<main><article>{text}{comments}</article>{comments}</main>") == "Head\nThe article."


def test_density_decides_which_part_is_the_article():
    long = ("A long paragraph of the article. " * 12).strip()
    story = f"<h1>Headline</h1><p>{long}</p><h2>Part</h2><p>Short.</p><p>{long}</p>"
    wanted = ["Headline", long, "Part", "Short.", long]
    teasers = "".join(f"<article><h2>Other {i}</h2><p>Read more</p></article>" for i in range(6))
    cards = "".join(f"<div><a href='/'>Other {i}</a></div>" for i in range(6))
    for page in (f"<main>{cards}<article>{story}</article>{cards}</main>", f"<article>{story}</article>{teasers}", f"{teasers}<div>{story}</div>{teasers}",
                 f"<div>{cards}</div><div>{story}</div><div>{cards}</div>", f"<article><header><h1>Headline</h1><p>By A. Author</p></header>{story[17:]}</article>"):
        assert html_text.main_text(f"<body>{page}</body>").split("\n") == wanted, page


def test_page_table(spark):
    rows = [(1, "u", "<article><p>Text</p></article>", "x"), (2, None, None, "x"), (None, "u", "", "x"), (1, "u", "<article><p>Text</p></article>", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    assert Counter(tuple(r) for r in html_text.page_texts(pages).collect()) == {(1, "u", "Text", 4): 2, (2, None, "", 0): 1, (None, "u", "", 0): 1}
    assert html_text.page_texts(pages.limit(0)).count() == 0
