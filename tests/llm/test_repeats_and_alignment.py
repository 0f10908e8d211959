"""Repeated strings, aligned tokens and prefix trees against brute force."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest

from keelson.llm import repeated_strings, token_alignment
from keelson.llm.prefix_tree import conversation_steps, prefix_tree
from keelson.llm.repeated_strings import without_repeats
from keelson.llm.subtree_totals import component_totals
from keelson.llm.token_alignment import Aligner, Fragment, align_tokens, text_ranges, with_link_counts


def remaining(rows):
    """doc_id to (bytes, removed, runs, kept), window by window."""
    seen, found = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start:start + 100]
            if window in seen:
                covered[start:start + 100] = b"\1" * 100
            seen.add(window)
        runs = sum(1 for i, c in enumerate(covered) if c and not (i and covered[i - 1]))
        found[doc_id] = (len(data), sum(covered), runs, bytes(b for b, c in zip(data, covered) if not c))
    return found


def made_up_texts():
    """Texts of few letters that share pieces, with copies, one-letter runs, zero bytes, empty and null ones."""
    chance = random.Random(3)
    pool = ["".join(chance.choice(["ab", "b", "aa", "é", "q", " "]) for _ in range(chance.randrange(60, 400))) for _ in range(8)]
    rows = [(-5, None), (-4, ""), (-3, "a" * 300), (-2, "\0" * 250), (-1, "x" * 99), (0, "x" * 100), (1, "x" * 100)]
    for i in range(2, 50):
        pieces = [chance.choice(pool)[chance.randrange(60):][:chance.randrange(80, 400)] for _ in range(chance.randrange(1, 4))]
        rows.append((i, chance.choice(pool) if i % 9 == 0 else "!".join(pieces)))
    return rows


@pytest.mark.parametrize("bucket_bytes,common,shard", [(10**8, 10**6, 20_000), (3_000, 3, 40)])
def test_repeated_strings_go_as_by_brute_force(spark, monkeypatch, bucket_bytes, common, shard):
    monkeypatch.setattr(repeated_strings, "SHARD_CONTEXTS", shard)
    rows = made_up_texts()
    df = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, key string").repartition(5)
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
             for r in without_repeats(df, bucket_bytes, common).collect()}
    assert found == remaining(rows)


def test_repeated_rows_are_one_document_and_an_empty_table_gives_none(spark):
    text = " ".join(map(str, range(200)))
    df = spark.createDataFrame([(1, text), (1, text), (None, "short"), (2, text)], "doc_id long, text string")
    removed = sorted(((r["doc_id"] or 0), r["n_removed"]) for r in without_repeats(df).collect())
    assert removed == [(0, 0), (1, 0), (1, 0), (2, len(text))]
    assert without_repeats(df.limit(0)).count() == 0


def test_subtree_totals_of_a_chain_a_star_and_a_random_tree():
    chance = random.Random(2)
    for parents in ([-1, *range(60)], [-1] + [0] * 60, [-1, -1] + [chance.randrange(i) for i in range(2, 200)], []):
        values = [(1, i) for i in range(len(parents))]
        expected = [list(v) for v in values]
        for node in reversed(range(len(parents))):
            if parents[node] >= 0:
                expected[parents[node]] = [a + b for a, b in zip(expected[parents[node]], expected[node])]
        assert component_totals(parents, values) == expected


@pytest.mark.parametrize("task_nodes", [50_000, 4])
def test_prefix_tree_by_brute_force(spark, task_nodes):
    chance = random.Random(5)
    # Made-up turns: few texts, so that many conversations begin alike.
    talks = {c: [("user", chance.choice(["hi", "yo", ""])) for _ in range(chance.randrange(1, 7))] for c in range(40)}
    talks[40] = [("user", "hi")] * 30
    rows = [(c, i or None, role or None, text or None) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    talks[41] = []  # without turns
    members = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, inside in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(inside) - 1) * (len(node[-1][1]) if node else 0)
    expected = sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n])
                      for n, m in members.items())
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tree = prefix_tree(conversation_steps(turns), spark.createDataFrame([(c,) for c in talks], "conv_id long"), task_nodes)
    assert sorted((r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"],
                   r["n_children"], r["n_leaves"], r["saved_chars"]) for r in tree.collect()) == expected


def test_prefix_tree_without_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree(conversation_steps(none), none).count() == 0


@pytest.fixture(scope="module")
def tokenizer_files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


#: Made-up texts with odd spaces, marks that one side changes, and strings that look like special tokens.
ODD_TEXTS = ["a plain sentence, isn't it?", " a", "a ", "a  b", "a\n b", "a \nb", None, "", "▁", "x▁y z", "<s> hi </s>", "\0 a",
             "é　 b", "😀 😀a", " ", "a\xa0 b", "a\x85 b", "<|endoftext|>", "<0x41>", "ﬁnd", "word " * 40 + "x" * 300 + " y z" * 20]


def aligned_by_hand(aligner, text):
    """(a tokens, b tokens, groups, links) from token ends alone."""
    tokens = aligner.tokens(text) if text else None
    if not tokens:
        return None
    sides = []
    for side in tokens:
        end, spans = 0, []
        for i, size in side:
            spans.append((i, end, end + size))
            end += size
        sides.append(spans)
    a, b = sides
    groups, low = [], 0
    for end in sorted({e for _, _, e in a} & {e for _, _, e in b}):
        groups.append("|".join(",".join(str(i) for i, _, e in side if low < e <= end) for side in sides))
        low = end
    return len(a), len(b), groups, [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]


@pytest.mark.parametrize("range_size,broadcast_pairs", [(1 << 16, 10**6), (120, 5)])
def test_aligned_tokens_and_link_counts(spark, tokenizer_files, range_size, broadcast_pairs):
    with open(tokenizer_files[0], encoding="utf-8") as f, open(tokenizer_files[1], "rb") as g:
        aligner = Aligner(f.read(), g.read())
    by_hand = [aligned_by_hand(aligner, t) for t in ODD_TEXTS]
    counts = Counter(link for found in by_hand if found for link in set(found[3]))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    expected = {i: (f[0], f[1], len(f[2]), len(f[3]), sum(counts[k] == most[k[0]] for k in f[3]), sum(counts[k] for k in f[3]),
                    ";".join(f[2]), hashlib.sha256(";".join(f[2]).encode()).hexdigest()) if f else (0, 0, 0, 0, 0, 0, "", "")
                for i, f in enumerate(by_hand)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, pairs int")
    found = with_link_counts(align_tokens(docs, *tokenizer_files, with_groups=True, range_size=range_size), broadcast_pairs)
    assert {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups"],
                          r["groups_sha256"]) for r in found.collect()} == expected


def test_fragments_combine_in_any_grouping(tokenizer_files):
    with open(tokenizer_files[0], encoding="utf-8") as f, open(tokenizer_files[1], "rb") as g:
        aligner = Aligner(f.read(), g.read())
    text = "Fragments of unbelievably long-winded wörter meet. " * 4 + "End"
    parts = [aligner.range_fragment(*r) for r in text_ranges(text, 7)]
    left = parts[0]
    for part in parts[1:]:
        left = left + part
    right = parts[-1]
    for part in reversed(parts[:-1]):
        right = part + right
    assert left == right == aligner.range_fragment(text, 0, len(text.encode()) + 1) and left.tail == Fragment().tail


def test_alignment_of_an_empty_table(spark, tokenizer_files):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert with_link_counts(align_tokens(none, *tokenizer_files)).count() == 0


def test_links_of_a_large_batch_leave_the_task_in_slices():
    class NoTokens:
        def groups(self, texts):
            return iter([None] * len(texts))

    batch = pd.DataFrame({"doc_id": range(50), "text": ["a " * 50_000] * 50})
    names = [column.split()[0] for column in token_alignment._RESULT.split(", ")]
    parts = list(token_alignment._summaries(NoTokens(), batch, names, False))
    assert max(map(len, parts)) <= 11
    assert [i for part in parts for i in part["doc_id"]] == list(range(50))


def test_new_words_are_encoded_in_few_calls(tokenizer_files, monkeypatch):
    with open(tokenizer_files[0], encoding="utf-8") as f, open(tokenizer_files[1], "rb") as g:
        aligner = Aligner(f.read(), g.read())
    words, calls, encoded = [f"w{i}é" for i in range(2000)], [], aligner._encoded
    monkeypatch.setattr(aligner, "_encoded", lambda texts: calls.append(texts) or encoded(texts))
    found = next(aligner.groups([" ".join(words)]))
    assert len([texts for texts in calls if texts]) == 1
    assert [g.decode() for g in found.text.split(b";")] == aligned_by_hand(aligner, " ".join(words))[2]
