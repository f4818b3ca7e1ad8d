"""Test the prefix trie against an in-memory reference implementation. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

from tests.llm.made_up import with_conflicting_columns
from tests.support import sort_rows, collect_sorted_rows
from wardlens.llm import prefix_trie
from wardlens.llm.prefix_trie import PrefixTrie

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_bytes",
    "ends_sha256",
)


def build_reference_trie(conversations):
    conv_ids_by_path = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_path[tuple(turns[:depth])].append(conv_id)
    leaf_counts, saved_bytes, nodes = {}, {}, []
    for path in sorted(conv_ids_by_path, key=len, reverse=True):
        conv_ids, child_paths = conv_ids_by_path[path], children[path]
        leaf_counts[path] = sum(leaf_counts[child] for child in child_paths) or 1
        saved_bytes[path] = sum(saved_bytes[child] for child in child_paths) + (
            len(conv_ids) - 1
        ) * len(path[-1][1].encode() if path else "")
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(path)
        )
        parent_id = conv_ids_by_path[path[:-1]][0] if path else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        nodes.append(
            (
                conv_ids[0],
                len(path),
                parent_id,
                len(conv_ids),
                len(child_paths),
                leaf_counts[path],
                saved_bytes[path],
                digest,
            )
        )
        children[path[:-1]].append(path)
    return sort_rows(nodes)


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, 3 * i - 4, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return spark.createDataFrame(random.Random(0).sample(rows, len(rows)), SCHEMA)


def test_nodes_match_reference_trie_even_when_groups_are_split(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(prefix_trie, "SEGMENT_TURNS", 16)
    monkeypatch.setattr(prefix_trie, "PART_IDS", 32)
    rng = random.Random(1)
    turns = [("user", "hi"), ("bot", "hi"), ("user", "grüß"), ("use", "rhi"), ("", "")]
    conversations = {
        conv_id: rng.choices(turns, k=rng.randrange(1, 7))
        for conv_id in range(-100, 300)
    }
    conversations |= dict.fromkeys(range(-99, 300, 3), turns[:3])
    conversations |= {
        1000: turns * 40,
        999: turns * 20,
        1001: [*turns * 30, ("bot", "bye")],
    }
    trie = PrefixTrie.build(make_turns_df(spark, conversations))
    assert collect_sorted_rows(
        trie.with_end_digests(), *COLUMNS
    ) == build_reference_trie(conversations)
    assert max(len(ids) for (ids,) in collect_sorted_rows(trie.ends, "conv_ids")) < 64


def test_handles_edge_case_turns(spark):
    long_text = "é" * 2_000_000
    rows = [
        *((1, 0, "user", None), (1, None, None, long_text)),
        *((2, -(2**63), "", long_text), (2, 2**63 - 1, "user", "")),
        *[(3, 0, "user", "again")] * 2,
        *(
            (4, 0, "user", "again"),
            (None, 0, "user", "again"),
            (5, 0, "user", "not listed"),
        ),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA),
        "depth",
        "high",
        "low",
        "n_bytes",
        "weight",
        "_segment",
    )
    conv_ids_df = spark.createDataFrame(
        [(1,), (2,), (3,), (3,), (4,), (None,), (0,)], "conv_id int"
    )
    shared_turns = [("", long_text), ("user", "")]
    expected = build_reference_trie(
        {
            0: [],
            1: shared_turns,
            2: shared_turns,
            3: [("user", "again")] * 2,
            4: [("user", "again")],
        }
    )
    assert (
        collect_sorted_rows(
            PrefixTrie.build(turns_df, conv_ids_df).with_end_digests(), *COLUMNS
        )
        == expected
    )


def test_duplicate_turn_numbers_are_ordered_deterministically(spark):
    rows = [
        (conv_id, 0, "user", text)
        for conv_id, texts in enumerate(("abc", "cba", "bca"))
        for text in texts
    ]
    nodes_df = PrefixTrie.build(spark.createDataFrame(rows, SCHEMA)).nodes
    assert collect_sorted_rows(nodes_df, "depth", "n_convs", "saved_bytes") == [
        (0, 3, 6),
        (1, 3, 6),
        (2, 3, 4),
        (3, 3, 2),
    ]


def test_empty_input_produces_no_nodes(spark):
    assert (
        collect_sorted_rows(
            PrefixTrie.build(spark.createDataFrame([], SCHEMA)).with_end_digests()
        )
        == []
    )
