"""SimHash groups and quality measures equal versions that follow their definitions literally and compare every pair."""

import random
import re

import xxhash

from haulage.llm import quality_rules, simhash_dedup

WORD = re.compile("[^\x20\x09-\x0d]+")


def made_up_texts():
    """Made up for the test: unrelated texts, chains of texts with ever more changed words, copies, odd ones."""
    rng = random.Random(11)
    vocabulary = [a + b for a in ("Ba", "te", "ko", "ñu", "Li") for b in ("r", "ston", "MA", "é", "#1", "漢")]
    separators = [" ", " ", " ", "\n", "\t ", " ", "\x1c", "\r\n"]
    texts = []
    for _ in range(12):
        words = [rng.choice(vocabulary) + rng.choice(separators) for _ in range(rng.choice([3, 60, 400, 1500]))]
        texts.append("".join(words))
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = "changed "
            texts.append("".join(words))
    line = "the same line again"
    texts += [None, "", " \n\t", texts[0], texts[0], "one", "ONE", "one two three", f"{line}\n" * 40, f"{line}\n{line} \n\n\n{line}", "$ % & | < > * #"]
    rng.shuffle(texts)
    return [(3 * i + 1, text, None) for i, text in enumerate(texts)]


def literal_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_comparing_every_pair(docs):
    rows = made_up_texts()
    prints = {i: literal_fingerprint(text) for i, text, _ in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[b] > group[a]:
                    group[b], changed = group[a], True
    assert 1 < len(set(group.values())) < len(group)
    got = simhash_dedup.near_duplicates(docs(rows)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert len(got) == len(rows)
    kept = [r.doc_id for r in simhash_dedup.keep_one(docs(rows)).collect()]
    assert sorted(kept) == sorted(set(group.values()))


def literal_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated), failed)


def test_quality_measures_equal_their_definitions(docs):
    rows = made_up_texts()
    got = {r.doc_id: r for r in quality_rules.measure(docs(rows)).collect()}
    for i, text, _ in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == literal_measures(text), text
        assert not (r.base_failed and r.kept)
    assert len(got) == len(rows)
    kept = {r.doc_id for r in quality_rules.keep_good(docs(rows)).collect()}
    assert kept == {i for i, r in got.items() if r.kept}
