"""The conversation trie equals one built from plain dictionaries, in shards and bands of any size."""

import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from haulage.llm import conversation_trie

COLUMNS = "conv_id bigint, turn bigint, role string, text string, depth string, a string, at string"


def made_up_turns() -> list[tuple]:
    """Chats made up for the test: few different turns, so that openings repeat, with odd rows."""
    chance = random.Random(11)
    rows = []
    for conv in [*range(60), *range(100, 160), 205, 311]:
        for turn in range(chance.choice([0, 1, 2, 3, 5, 9])):
            rows.append((conv, turn, chance.choice(["user", "assistant"]), chance.choice(["Yes.", "No.", "漢字 😀", ""])))
    rows += [(conv, turn, "user", "The same long chat.") for conv in (400, 401, 402, 403) for turn in range(75 + conv % 2)]
    rows += [(300 + i, t, "user", f"copy {t}") for i in range(40) for t in range(7)]
    rows += [(7, None, None, None), (7, 3, "user", None), (7, 3, "user", None), (8, 2, None, "No role"), (8, 2, "user", "Same turn"), (None, 1, "user", "No chat")]
    return rows


def by_hand(rows: list[tuple]) -> Counter:
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    chats = {}
    for conv, turns in own.items():
        wanted = zlib.crc32(str(conv).encode()) % 6
        chats[conv] = tuple(t[2:] for t in sorted(own.get(conv - conv % 100, []))[:wanted] + sorted(turns)[wanted:])
    members, children = defaultdict(list), defaultdict(list)
    for conv, chat in chats.items():
        for depth in range(len(chat) + 1):
            members[chat[:depth]].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            children[node[:-1]].append(node)
    return Counter((
        min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node], saved[node],
        sha256(",".join(map(str, sorted(c for c in convs if len(chats[c]) == len(node)))).encode()).hexdigest())
        for node, convs in members.items())


@pytest.mark.parametrize("shard", [100_000, 9])
def test_trie_equals_one_built_by_hand(spark, monkeypatch, shard):
    monkeypatch.setattr(conversation_trie, "SHARD_BANDS", shard)
    # Turns that tie on their number and role would follow by a hash of their text, so the rows have no such pair of different texts.
    rows = made_up_turns()
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], COLUMNS)
    trie = conversation_trie.prefix_trie(conversation_trie.with_shared_openings(conversation_trie.numbered_turns(table)))
    assert Counter(tuple(r) for r in trie.collect()) == by_hand(rows)


def test_conversations_as_they_are(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi"), (2, 0, "user", "Hi"), (2, 1, "assistant", "Hello")], "conv_id int, turn int, role string, text string")
    rows = {(r.conv_id, r.depth): r for r in conversation_trie.prefix_trie(conversation_trie.numbered_turns(table)).collect()}
    assert set(rows) == {(1, 0), (1, 1), (2, 2)}
    assert rows[1, 0].saved_tokens == rows[1, 1].saved_tokens == 2 and rows[2, 2].parent_conv_id == 1
    assert rows[1, 1].ends_sha256 == sha256(b"1").hexdigest()


def test_no_conversations(spark):
    for rows in ([], [(None, 1, "user", "No chat", "x", "y", "z")]):
        turns = conversation_trie.numbered_turns(spark.createDataFrame(rows, COLUMNS))
        assert conversation_trie.prefix_trie(conversation_trie.with_shared_openings(turns)).count() == 0
