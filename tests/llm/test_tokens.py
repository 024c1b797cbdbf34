"""Token alignment and token files, against whole-text encoding by the tokenizer libraries themselves."""

import collections
import random
import re
import struct

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelscore.llm.alignment import ID_RANGE, align_tokens, byte_level_letters, link_counts, rate_links
from panelscore.llm.records import ALPHABETS, blanks_and_case_ignored, frame, masked_checksums, read_token_records, token_sequences, unframe, write_token_records
from panelscore.llm.tokenizing import tokenizer_file
from panelscore.session import run_folder

BYTE_LEVEL, PIECES, WORDS = (tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"))
SCHEMA = "doc_id long, text string, id string, tokens string"


def _texts():
    """Made-up texts: plain sentences, random mixes of blanks, scripts and signs, and odd ones."""
    rng = random.Random(4)
    words = ["the", "reading", "of", "Größe", "élan", "don't", "we'll", "2024", "naïve", "(see", "below)", "...", "日本語", "x" * 80]
    bits = [" ", " ", "  ", "\n", "\t", "\xa0", "　", "\x1c", "a", "bc", "é", "é", "1", "!", "▁", "日", "😀", "'s", "İ", "ß", "\x00"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    texts += ["".join(rng.choices(bits, k=rng.randint(1, 25))) for _ in range(300)]
    return [*texts, None, "", " ", "  a", "a ", "<|endoftext|> <s>", "<|startoftext|>x", "<|STARTOFTEXT|>x", "U.S.A., e.g. IT'S.", "▁", "a ▁b", texts[0], "y" * 30_000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, "clash", "clash") for k, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, (None, "no id", None, None)], SCHEMA)


def _expected_groups(text, first, second):
    """Groups by the definition: byte offsets at which tokens of both whole encodings end."""
    letters = byte_level_letters()
    a = first.encode(" " + text, add_special_tokens=False)
    a_bytes = [bytes(letters[c] for c in token) for token in a.tokens]
    b_ids = second.encode(text)
    pieces = [second.id_to_piece(i) for i in b_ids]
    b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    a_ends, b_ends = (list(np.cumsum([len(t) for t in own])) for own in (a_bytes, b_bytes))
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append((tuple(a.ids[i:k]), tuple(b_ids[j:m])))
        i, j = k, m
    return groups


def test_alignment_equals_whole_encodings(documents):
    first, second = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    want = {r.doc_id: _expected_groups(r.text or "", first, second) for r in documents.collect()}
    counts = collections.Counter((a[-1], b[-1]) for groups in want.values() for a, b in groups)
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    aligned = align_tokens(documents, BYTE_LEVEL, PIECES)
    assert {(r.link // ID_RANGE, r.link % ID_RANGE): r["count"] for r in link_counts(aligned).collect()} == counts
    got = aligned.withColumn("rated", rate_links(link_counts(aligned))("links", "times")).collect()
    assert len(got) == len(want)
    for r in got:
        groups = want[r.id]
        links = [(a[-1], b[-1]) for a, b in groups]
        assert r.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        best = sum(counts[link] == highest[link[1]] for link in links)
        assert tuple(r.rated) == (len(links), best, sum(counts[link] for link in links))


def test_alignment_of_nothing(documents):
    aligned = align_tokens(documents.limit(0), BYTE_LEVEL, PIECES)
    assert aligned.select(rate_links(link_counts(aligned))("links", "times")).count() == 0
    blank = align_tokens(documents.where("text is null or text = ''"), BYTE_LEVEL, PIECES)
    assert {tuple(r[0]) for r in blank.select(rate_links(link_counts(blank))("links", "times")).collect()} == {(0, 0, 0)}


def test_token_files_hold_whole_encodings_in_order(spark, documents):
    tokenizer = Tokenizer.from_file(WORDS)
    known = documents.where("doc_id is not null").repartition(5, F.rand(3))
    path = run_folder(spark, "token-files")
    write_token_records(known, path, WORDS, end_id=2, width=2, read_alike=blanks_and_case_ignored)
    start = 0
    got = read_token_records(spark, path).collect()
    assert [r.id for r in got] == sorted(r.id for r in got)
    texts = {r.doc_id: r.text for r in known.collect()}
    assert len(got) == len(texts)
    for r in got:
        ids = [*tokenizer.encode(texts[r.id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, bytes(r.tokens)) == (start, struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def test_words_read_by_the_model_alone_keep_their_ids(spark):
    """Made-up runs of letters, marks, special tokens and characters that join a letter before them."""
    rng, tokenizer = random.Random(6), Tokenizer.from_file(WORDS)
    bits = [*"!'(*.<_|~", "'s", "'LL", " ", "  ", "\t", "\u0301", "\u0338", "İ", "日", "1", "½", "<|endoftext|>", "the", "한"]
    texts = ["".join(rng.choice(bits if rng.random() < 0.5 else ALPHABETS) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    texts += [ALPHABETS, *(f"a{letter}'s {letter}*" for letter in ALPHABETS)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = token_sequences(rows, WORDS, 2, read_alike=blanks_and_case_ignored, word_letters=ALPHABETS).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = [*tokenizer.encode(texts[r.id], add_special_tokens=False).ids, 2]
        assert bytes(r.tokens) == struct.pack(f"<{len(ids)}I", *ids)


def test_token_files_of_odd_tables(spark, documents):
    path = run_folder(spark, "token-files")
    write_token_records(documents.limit(0), path, WORDS, end_id=2)
    assert read_token_records(spark, path).count() == 0
    path = run_folder(spark, "token-files")
    write_token_records(spark.createDataFrame([(7, "b"), (None, "a"), (7, "b"), (7, None)], "doc_id int, text string"), path, WORDS, 2)
    assert [(r.id, r.start, len(r.tokens)) for r in read_token_records(spark, path).collect()] == [(-(2**63), 0, 8), (7, 2, 4), (7, 3, 8), (7, 5, 8)]
    assert token_sequences(documents, WORDS, 2).count() == documents.count()


def test_records_are_framed_with_masked_checksums():
    def masked(crc):
        return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF

    data = np.frombuffer(b"..123456789", dtype=np.uint8)
    assert masked_checksums(data, np.array([2]), np.array([11])).tolist() == [masked(0xE3069283)]  # the published check value
    rng = np.random.default_rng(1)
    sequences = [rng.bytes(int(n)) for n in (4, 5, 511, 512, 513, 1024, 70_000)]
    whole, ends = frame(sequences)
    starts = np.concatenate([[0], ends[:-1]])
    assert unframe(whole, starts, ends) == sequences
    assert struct.unpack("<Q", whole[:8]) == (4,)
    for place in (0, 9, 13, 17, len(whole) - 1):
        damaged = bytearray(whole)
        damaged[place] ^= 1
        with pytest.raises(ValueError):
            unframe(bytes(damaged), starts, ends)
