"""Each corpus operator against a plain version of its rule, with odd rows among its input."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgertrace.llm import decontamination, encoding, near_duplicates, passages, vectors
from ledgertrace.llm.chat import format_conversations, parsed_turns, trained_text
from ledgertrace.llm.decontamination import find_leaks, without_leaks
from ledgertrace.llm.encoding import CorpusEncoder
from ledgertrace.llm.language import UNKNOWN, identify_language, train_language
from ledgertrace.llm.packing import pack_documents
from ledgertrace.llm.repeats import repeated_starts
from ledgertrace.llm.sampling import held_out, sampled_texts
from ledgertrace.llm.token_counts import WORD_START, UnigramCounter, count_tokens
from ledgertrace.llm.token_files import read_token_files, token_index, write_token_files
from ledgertrace.llm.toxicity import score_toxicity, train_toxicity, without_toxic
from ledgertrace.llm.vectors import near_vector_groups

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Columns that operators make themselves, here as extra columns of their input.
DOCS = "doc_id long, text string, start string, score string, key string, component_id string"


def words(rng, count, size=400):
    return " ".join(f"{rng.choice('bcdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(size)}" for _ in range(count))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "s", None, "k", "c") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    base = [words(rng, n) for n in (3, 40, 90, 300, 2500)]
    edited = []
    for text in base[1:4]:
        for share in (0.01, 0.03, 0.05, 0.08):
            edited.append(" ".join(w if rng.random() > share else "changed" for w in text.split()))
    shared = words(rng, 60)
    around = [f"{words(rng, 20)} {shared} {words(rng, 30)}" for _ in range(8)]
    return [None, "", " \n ", "one", "ONE", "a b c d", *base, base[2], base[2].upper(), *edited, *around, "é" * 150, "x" * 500, "don't  stop\n\tnow"]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packing_keeps_every_id_once(spark, texts, file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/{file}")
    found, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(documents(spark, texts), f"{TOKENIZERS}/{file}", 256).collect():
        found[r.doc_id].append((r.start, list(np.frombuffer(r.ids, "<u4"))))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert sum((ids for _, ids in sorted(found[i])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(256 - sum(n for _, n in p) for p in sequences.values()) < 256 * 4


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_added_tokens_within_texts_get_their_own_ids(file):
    """The texts are made up of marks, parts of marks and what surrounds them."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/{file}")
    rng = random.Random(5)
    parts = ["<|endoftext|>", "<|startoftext|>", "<|endof", "text|>", "<|ENDOFTEXT|>", "<", "|>", " ", "  ", "\n", "a", "it's", "7", "é", "."]
    made = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)]
    ids, counts = CorpusEncoder(f"{TOKENIZERS}/{file}").encode(pa.array(made))
    ends = np.cumsum(counts)
    for text, start, end in zip(made, ends - counts, ends, strict=True):
        assert list(ids[start:end]) == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_ids_stay_right_when_the_memory_of_pieces_is_renewed(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_PIECES", 30)
    encoder = CorpusEncoder(f"{TOKENIZERS}/byte_bpe_50k.json")
    rng = random.Random(2)
    for _ in range(12):
        text = words(rng, 20, size=4)
        ids, count = encoder.encode(pa.array([text, None]))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids and count[1] == 0
    assert encoder.earlier


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_encoded_many_at_a_time(file):
    """The texts are made up; some words have letters of other scripts, apostrophes or digits."""
    encoder = CorpusEncoder(f"{TOKENIZERS}/{file}")
    tokenizer, calls = encoder.tokenizer, []

    class Counted:
        def encode(self, text, **options):
            calls.append(1)
            return tokenizer.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            calls.extend([1] * len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

        def __getattr__(self, name):
            return getattr(tokenizer, name)

    encoder.tokenizer = Counted()
    rng = random.Random(3)
    made = [" ".join("".join(rng.choices("abcdeéßЖñ", k=7)) for _ in range(400)) + " it's 7up" for _ in range(10)]
    ids, counts = encoder.encode(pa.array(made))
    ends = np.cumsum(counts)
    for text, start, end in zip(made, ends - counts, ends, strict=True):
        assert list(ids[start:end]) == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder.known) > 2000 and len(calls) < len(encoder.known)


def test_token_files_round_trip(spark, texts, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    write_token_files(documents(spark, texts).repartition(5), f"{scratch}/files", f"{TOKENIZERS}/word_bpe_49k.json", sequence_tokens=64)
    read = {r.doc_id: list(np.frombuffer(r.ids, "<u4")) for r in read_token_files(spark, f"{scratch}/files").collect()}
    assert read == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    start = 0
    for r in sorted(token_index(spark, f"{scratch}/files").collect()):
        assert (r.start, r.n_tokens) == (start, len(read[r.doc_id]))
        start += r.n_tokens


def test_token_counts_match_a_plain_search(spark):
    pieces = [WORD_START, "a", "b", "ab", WORD_START + "a", "ba", "abab", "c"]
    counter = UnigramCounter(pieces)

    def best(text):
        options = [(0.0, 0)] if not text else []
        for end in range(1, len(text) + 1):
            if text[:end] in counter.scores:
                score, tokens = best(text[end:])
                options.append((score + counter.scores[text[:end]], tokens - 1))
        if text:
            score, tokens = best(text[1:])
            size = len(text[0].encode())
            options.append((score + size * counter.unknown, tokens - size))
        return max((round(s, 9), t) for s, t in options)

    rng = random.Random(2)
    sample = sorted({"".join(rng.choice("abcé") for _ in range(rng.randint(1, 8))) for _ in range(60)})
    assert counter.counts(sample) == [-best(WORD_START + w)[1] for w in sample]
    got = {r.doc_id: (r.n_words, r.n_tokens > 0) for r in count_tokens(documents(spark, [None, "", "two  words\n"]), f"{TOKENIZERS}/piece_bpe_32k.model").collect()}
    assert got == {0: (0, False), 1: (0, False), 2: (2, True)}


def test_chat_reads_back_exactly(spark):
    # Made-up turns that hold control strings of chat templates.
    turns = [
        (1, 0, "system", "<|start|>user<|message|>"), (1, 2, "assistant", "a<"), (1, 1, "user", r"<\|end|> [INST] <\s>"), (1, 3, "assistant", "|>b"),
        (1, 3, "assistant", "|>b"), (2, 0, None, None), (None, 0, "assistant", "é</s>"), (3, None, "user", "x"), (3, 0, "assistant", ""),
    ]
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, message string")
    out = format_conversations(rows)
    got = {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in out.select("conv_id", parsed_turns(out.formatted), trained_text(out.formatted, out.loss)).collect()}
    assert got == {
        1: ([("system", turns[0][3]), ("user", turns[2][3]), ("assistant", "a<"), ("assistant", "|>b"), ("assistant", "|>b")], "a<|>b|>b"),
        2: ([("", "")], ""),
        None: ([("assistant", "é</s>")], "é</s>"),
        3: ([("user", "x"), ("assistant", "")], ""),
    }


def plain_groups(texts):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({hash(tuple(w[i : i + 5])) for i in range(len(w) - 4)} or ({hash(tuple(w))} if w else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_near_duplicates_match_all_pairs(spark, texts):
    got = {r[0]: tuple(r[1:]) for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == plain_groups(texts)
    assert len({g for _, g, _ in got.values()}) < len(texts)


def test_similar_sets_may_share_few_of_their_smallest_hashes(spark):
    # 30 of the 64 smallest hashes are shared, and all later ones.
    a, b = ([h for h in range(300) if h >= 64 or h < 30 or h % 2 == odd] for odd in (0, 1))
    whole = spark.createDataFrame([(1, a), (2, b)], "doc_id long, hashes array<long>")
    sketches = spark.createDataFrame([(1, a[:64]), (2, b[:64])], whole.schema)
    pairs = spark.createDataFrame([(1, 2)], "a long, b long")
    assert [tuple(r) for r in near_duplicates._verified(pairs, sketches, whole).collect()] == [(1, 2)]


@pytest.mark.parametrize("block", [1000, 1])
def test_repeated_passages_match_all_strings(spark, texts, block, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_RUNS", block)
    length = 200
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    expected = {}
    for i, text in enumerate(raw):
        gone = {k for at in range(len(text) - length + 1) if seen[text[at : at + length]] > 1 for k in range(at, at + length)}
        expected[i] = bytes(b for k, b in enumerate(text) if k not in gone)
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, sum(s.length for s in r.removed)) for r in passages.remove_repeated_passages(documents(spark, texts), length).collect()}
    assert got == {i: (kept, len(raw[i]), len(raw[i]) - len(kept)) for i, kept in expected.items()}
    assert got[len(texts) - 2][0] == b""


def test_interval_expansion_matches_counting():
    rng = random.Random(3)
    for length in (2, 5, 9):
        for _ in range(60):
            strings = [bytes(rng.choice(b"aab") for _ in range(rng.randint(0, 25))) for _ in range(5)]
            seen = Counter(s[i : i + length] for s in strings for i in range(len(s) - length + 1))
            at = np.append(0, np.cumsum([len(s) for s in strings]))
            got = repeated_starts(np.frombuffer(b"".join(strings), np.uint8), at, length)
            assert got.tolist() == [len(s) - i >= length and seen[s[i : i + length]] > 1 for s in strings for i in range(len(s))]


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 16))
    x = centres[rng.integers(0, 30, 300)] + rng.standard_normal((300, 16)) * rng.choice([0.02, 0.1, 0.2], 300)[:, None]
    rows = [(i, [float(v) for v in e], i % 2, "x") for i, e in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows += [(300 + i, e, 0, "x") for i, e in enumerate(odd)] + [(400, rows[0][1], None, "x"), rows[1]]
    got = {r[0]: tuple(r[1:]) for r in near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, cell string")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2) & ~np.eye(300, dtype=bool)
    group = np.arange(300)
    for _ in range(300):
        group = np.minimum(group, np.where(near, group, 1000).min(1))
    expected = {i: (int(near[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(300)}
    assert got == expected | {i: (0, i, True) for i in [*range(300, 306), 400]}
    assert near.sum() > 100


def test_only_colliding_vectors_have_their_cosine_computed(monkeypatch):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((400, 64))
    x[200:250] = x[:50] + 0.1 * rng.standard_normal((50, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    computed = []
    monkeypatch.setattr(vectors, "cosines", lambda a, b: computed.append(len(a)) or (a * b).sum(1))
    i, j = vectors.near_pairs(x[:200], x[200:], 0.98)
    assert list(zip(i.tolist(), j.tolist(), strict=True)) == [(k, k) for k in range(50)]
    assert 50 <= sum(computed) < 100


def test_leaks_are_found_exact_and_edited(spark):
    rng = random.Random(8)
    items = [words(rng, 30, 5000) for _ in range(20)]
    edited = " ".join("other" if i % 7 == 3 else w for i, w in enumerate(items[2].split()) if i != 12)
    docs = documents(spark, [None, "", words(rng, 500, 5000), f"{words(rng, 50)} {items[1].upper()} {words(rng, 9)}", f"{words(rng, 5)}, ({edited})", items[3]])
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (52, "two words")], "item_id long, text string")
    got = find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(3, 1), (4, 2), (5, 3)}
    assert {r.doc_id for r in without_leaks(docs, benchmark).collect()} == {0, 1, 2}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_without_their_rarest_words(spark):
    rng = random.Random(12)
    common = words(rng, 40, 5000).split()
    item = [f"rare{i}" if i in (4, 9, 14) else rng.choice(common) for i in range(20)]
    # A made-up copy in which just the rare words changed.
    copy = ["other" if w.startswith("rare") else w for w in item]
    docs = documents(spark, [" ".join(common * 20), "rare4 rare9 rare14", f"{words(rng, 30)} {' '.join(copy)} {words(rng, 30)}"])
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.score) for r in find_leaks(docs, benchmark).collect()] == [(2, 7, 31 / 40)]
    assert {r.doc_id for r in without_leaks(docs, benchmark).collect()} == {0, 1}


def test_long_benchmark_items_are_looked_up_in_several_blocks(spark, monkeypatch):
    rng = random.Random(13)
    items = [words(rng, n, 5000) for n in (30, 400, 30, 30, 200, 30)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string").coalesce(1)
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 600)
    assert [b.ids.tolist() for b in decontamination._blocks(benchmark)] == [[0], [1], [2, 3], [4], [5]]
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, items), benchmark).collect()} == {(i, i) for i in range(6)}


def test_toxicity_is_learned_from_document_labels(spark):
    rng = random.Random(9)
    # Made-up insults stand for toxic words.
    toxic = [i % 4 == 0 for i in range(400)]
    bodies = [". ".join(words(rng, 8, 60) + (" snarlword" if bad and k == 2 else "") for k in range(5)) for bad in toxic]
    labels = [(i, t, int(bad)) for i, (t, bad) in enumerate(zip(bodies, toxic, strict=True))]
    train = spark.createDataFrame([r for r in labels if r[0] % 5], "doc_id long, text string, toxic int")
    model = train_toxicity(train)
    docs = documents(spark, [*bodies, None, ""])
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    held_out = range(0, 400, 5)
    assert np.mean([(got[i].score >= 0.3) == toxic[i] for i in held_out]) > 0.95
    assert "snarlword" in bodies[0].encode()[got[0].worst_start : got[0].worst_end].decode()
    assert 0 <= got[400].score < 0.3 and got[401].worst_start is None
    assert without_toxic(docs, model).columns == docs.columns
    assert train_toxicity(train.limit(0)).leak == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(10)
    # Made-up languages by the letters they use; "de" and "en" are of one family.
    letters = {"en": "thewa", "de": "dersch", "fr": "ouela", "zz": "qxkvy"}
    rows = [(i, " ".join("".join(rng.choice(letters[k]) for _ in range(4)) for _ in range(30)), k) for i, k in enumerate(list(letters) * 50)]
    model = train_language(spark.createDataFrame([*rows[:120], (999, None, "en"), (998, "a", None)], "doc_id long, text string, lang string"))
    got = {r.doc_id: r for r in identify_language(documents(spark, [t for _, t, _ in rows[120:]] + [None, "", "12 !"]), model).collect()}
    assert [got[i].lang_pred for i in range(80)] == [k for _, _, k in rows[120:]]
    assert [got[i].lang_pred for i in (80, 81, 82)] == [UNKNOWN] * 3
    assert all(0 <= r.score <= 1 for r in got.values())


def test_empty_tables_and_lone_texts(spark, scratch):
    for texts in ([], [None], ["a single text"]):
        docs = documents(spark, texts)
        assert pack_documents(docs, f"{TOKENIZERS}/byte_bpe_50k.json").count() == len(texts)
        assert near_duplicates.near_duplicate_groups(docs).count() == len(texts)
        assert passages.remove_repeated_passages(docs).count() == len(texts)
        write_token_files(docs, f"{scratch}/{len(texts)}{texts == [None]}", f"{TOKENIZERS}/word_bpe_49k.json")
        assert token_index(spark, f"{scratch}/{len(texts)}{texts == [None]}").count() == len(texts)
    assert near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_pages_of_one_template_and_edited_copies_are_not_all_compared(spark, monkeypatch):
    rng = random.Random(14)
    template, base = words(rng, 900).split(), words(rng, 400).split()
    pages = [" ".join([*template, *words(rng, 600, 10**6).split()]) for _ in range(300)]
    # Made-up copies of which most are just too different from each other.
    copies = [" ".join(w if rng.random() > 0.03 else f"edit{rng.randrange(10**9)}" for w in base) for _ in range(300)]
    verified = []
    real = near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "_verified", lambda pairs, *rest: verified.append(pairs.count()) or real(pairs, *rest))
    texts = [*pages, *copies]
    got = {r[0]: tuple(r[1:]) for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == plain_groups(texts)
    assert sum(verified) < 10 * len(texts)


def test_very_long_texts_are_worked_on_in_parts(spark):
    rng = random.Random(15)
    passage = words(rng, 100, 10**6)
    long = f"{words(rng, 300_000, 10**9)} {passage} {words(rng, 300_000, 10**9)}"
    docs = documents(spark, [long, f"{passage} end", long.replace(passage, "")])
    cut = {r.doc_id: (r.n_bytes, sum(s.length for s in r.removed)) for r in passages.remove_repeated_passages(docs, 200).collect()}
    assert cut[0] == (len(long), len(long)) or cut[0][1] >= len(long) - 2 - len(passage)
    assert cut[1][1] >= len(passage)
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {0: 0, 1: 1, 2: 0}


def test_held_out_labels_are_never_learned(spark):
    docs = documents(spark, [f"text {i}" for i in range(200)])
    labels = docs.select("doc_id", (docs.doc_id % 2).cast("int").alias("toxic"), F.lit(None).alias("text"))
    changed = labels.withColumn("toxic", F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    learned = [sorted(tuple(r) for r in sampled_texts(docs, l, "toxic", 30).collect()) for l in (labels, changed)]
    assert learned[0] == learned[1] and 20 < len(learned[0]) < 100
    assert sampled_texts(docs, labels.union(labels), "toxic", 500).count() == labels.where(~held_out()).count()
    assert sampled_texts(docs, labels.limit(0), "toxic", 30).count() == 0
