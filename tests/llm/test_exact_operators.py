"""Operators whose results a brute-force version can state, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_copies
from pitchline.llm import packing, quality_rules, repeated_text, simhash, token_files
from pitchline.llm.components import components
from pitchline.llm.simhash import near_duplicates
from pitchline.llm.tokens import encoder, word_tokenizer

DOCUMENTS = "doc_id long, text string, start string, score string"


def made_texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, odd characters, repeats, long and empty ones."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeéßñ") for _ in range(draw.randint(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, base = prose(40), prose(300)
    near = base.split()
    near[150] = "changed"
    texts = [base, base, " ".join(near), passage, f"{prose(30)} {passage} {prose(30)}", f"{passage}\n{prose(50)}", passage * 2]
    texts += [None, "", " \n\t ", "a", "aaaa" * 200, "ab" * 300, "Don't STOP!!! <|endoftext|> (end). 3.5 km x\x1cy", "é" * 150]
    texts += [prose(60) + "\n\n" + "line one\nline one\nline one", "😀 " * 90, prose(5000), "#*$%&|<> " * 60]
    return texts + [f"{passage[5:]}{i} {prose(3)}" for i in range(30)]


@pytest.fixture(scope="module")
def rows():
    return [(3 * i, text, "clash", None) for i, text in enumerate(made_texts())]


@pytest.fixture(scope="module")
def documents(spark, rows):
    shuffled = random.Random(1).sample(rows, len(rows))
    return spark.createDataFrame(shuffled, DOCUMENTS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def without_earlier(rows, length=100):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            part = data[i : i + length]
            if part in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(part)
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[doc_id] = (bytes(c for c, g in zip(data, gone) if not g), len(data), sum(gone), runs)
    return out


@pytest.mark.parametrize("together", [10_000, 1])
def test_repeats_match_a_scan_of_all_strings(documents, rows, monkeypatch, together):
    monkeypatch.setattr(repeated_text, "TOGETHER", together)
    got = {r[0]: (bytes(r[1]), *r[2:]) for r in repeated_text.without_repeats(documents).collect()}
    assert got == without_earlier(rows)


def test_suffixes_are_ranked_by_their_bytes():
    draw = np.random.default_rng(2)
    for alphabet, size in ((2, 700), (256, 300), (1, 150), (3, 99)):
        text = draw.integers(0, alphabet, size).astype(np.uint8)
        whole = bytes(text)
        strings = [whole[i : i + 100] for i in range(size - 99)]
        order = {s: r for r, s in enumerate(sorted(set(strings)))}
        assert repeated_text.suffix_ranks(text).tolist() == [order[s] for s in strings]


def test_ids_of_odd_letters_match_the_tokenizer():
    """Random strings, with letters that become two characters in lower case before closing marks."""
    draw, path = random.Random(6), word_tokenizer()
    tokenizer, own = Tokenizer.from_file(path), encoder(path)
    blocks = (0x20, 0x250), (0x300, 0x530), (0x600, 0x6FF), (0x1E00, 0x2100), (0x3040, 0x30FF), (0xFB00, 0xFB50), (0x1F600, 0x1F640)
    odd = [chr(c) for low, high in blocks for c in range(low, high)]
    made = ["".join(draw.choice(draw.choice((odd, "abİIıéß .,!?;:'\n"))) for _ in range(draw.randint(1, 14))) for _ in range(5000)]
    for text in ["TÜRKİYE CUMHURİYETİ.", "İ", "İ!!", *made]:
        ids = np.frombuffer(own.encode(text.encode()), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1], ascii(text)


def test_long_texts_are_parsed_in_blocks_alike(monkeypatch):
    text = (" ".join(str(random.Random(5).random()) for _ in range(1)) * 3 + "".join(map(str, range(3000)))).encode()
    whole = repeated_text.parse(text)
    monkeypatch.setattr(repeated_text, "BLOCK", 500)
    for a, b in zip(whole, repeated_text.parse(text)):
        assert (a == b).all()


def test_cut_rows_keep_their_columns_and_whole_characters(documents, rows):
    got = repeated_text.unrepeated(documents)
    assert got.columns == documents.columns
    kept = {r.doc_id: r for r in got.collect()}
    assert len(kept) == len(rows) and {r.start for r in kept.values()} == {"clash"}
    assert kept[0].text == rows[0][1] and kept[3].text == ""
    assert "�" not in "".join(r.text for r in kept.values())


def test_repeated_rows_do_not_remove_each_other(spark):
    text = "".join(map(str, range(200)))
    twice = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert {r.n_removed for r in repeated_text.without_repeats(twice).collect()} == {0}


def by_hand(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    width = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in range(len(words) - width + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(documents, rows):
    prints = {r[0]: by_hand(r[1]) for r in rows}
    root = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    got = {r[0]: (int(r[1], 16), r[2]) for r in near_duplicates(documents).collect()}
    assert got == {d: (prints[d], root[d]) for d in prints}


@pytest.mark.parametrize("distance", [2, 1, 0])
def test_groups_with_a_huge_one_match_all_pairs(spark, monkeypatch, distance):
    """Made-up fingerprints: thousands around one value, chains, pairs whose flips lie in one byte or two, and many copies."""
    draw = np.random.default_rng(distance)
    flips = lambda n, most: sum((np.uint64(1) << draw.integers(0, 64, n, np.uint64)) * (draw.random(n) < 0.7) for _ in range(most))
    centre, others = draw.integers(0, 1 << 64, 1, np.uint64), draw.integers(0, 1 << 64, 300, np.uint64)
    bits = np.concatenate((centre ^ flips(1500, 2), centre ^ flips(500, 5), others, others ^ flips(300, 2), others[:9].repeat(30)))
    ids = draw.permutation(len(bits)).astype(np.int64)
    near = np.bitwise_count(bits[:, None] ^ bits) <= distance
    least = ids.copy()
    while True:
        reached = np.where(near, least, len(bits)).min(axis=1)
        if (reached == least).all():
            break
        least = reached
    table = spark.createDataFrame(list(zip(ids.tolist(), bits.view(np.int64).tolist())), "doc_id long, bits long")
    monkeypatch.setattr(simhash, "fingerprints", lambda documents, width: documents)
    got = {r.doc_id: r.component_id for r in near_duplicates(table, distance=distance).collect()}
    assert got == dict(zip(ids.tolist(), least.tolist()))


def test_documents_without_id_are_no_copies(spark):
    words = "many plain words that stand in this text once and are all kept as they are".split()
    texts = [(1, " ".join(words)), (2, " ".join(words)), (None, " ".join(words)), (None, "a text of its own"), (None, None), (4, "")]
    texts += [(None, "x " * n) for n in range(3, 9)] + [(None, f"x x x {w}") for w in words]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    groups = near_duplicates(documents).collect()
    assert len(groups) == len(texts)
    assert {(r.doc_id, r.component_id) for r in groups} == {(1, 1), (2, 1), (4, 4), (None, None)}
    kept = drop_near_copies(spark, documents, "").collect()
    assert Counter(map(tuple, kept)) == Counter(t for t in texts if t[0] != 2)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 160)}


def token_ids(text: str | None) -> bytes:
    ids = Tokenizer.from_file(word_tokenizer()).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], "<u4").tobytes()


def test_token_files_give_every_document_back(documents, rows):
    files = token_files.write_token_files(documents, word_tokenizer())
    got = {r.doc_id: (r.start, bytes(r.ids)) for r in token_files.read_token_files(files).collect()}
    start = 0
    for doc_id, text, *_ in rows:
        assert got[doc_id] == (start, token_ids(text))
        start += len(token_ids(text)) // 4
    some = token_files.read_token_files(files, [3, 6]).collect()
    assert {r.doc_id: (r.start, bytes(r.ids)) for r in some} == {d: got[d] for d in (3, 6)}


def test_damaged_token_file_is_refused(documents):
    path = token_files.write_token_files(documents, word_tokenizer()).first().path.removeprefix("file://")
    data = bytearray(open(path, "rb").read())
    data[-10] ^= 1  # in the last checksum
    with open(path, "wb") as file:
        file.write(data)
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.read_file(path))


def test_packed_pieces_cover_each_token_once(documents, rows):
    ids = {r[0]: token_ids(r[1]) for r in rows}
    places, windows = defaultdict(list), defaultdict(list)
    for p in packing.pack_documents(documents, word_tokenizer(), 256).collect():
        assert p.doc_tokens == len(ids[p.doc_id]) // 4
        assert p.ids_crc32 == crc32(ids[p.doc_id][4 * p.start : 4 * (p.start + p.length)])
        places[p.doc_id].append((p.start, p.length))
        windows[p.sequence_id].append((p.offset, p.length))
    for pieces in [*places.values(), *windows.values()]:
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
    assert {d: sum(n for _, n in p) * 4 for d, p in places.items()} == {d: len(x) for d, x in ids.items()}
    assert all((n := sum(n for _, n in w)) <= 256 and n & (n - 1) == 0 for w in windows.values())


def test_packer_takes_the_level_with_the_least_squares():
    packer = packing.Packer(10)
    for size in (6, 6, 3, 7):
        packer.add(size, bytes(4 * size))
    assert packer.counts[[6, 9, 7]].tolist() == [1, 1, 1]


def test_rule_counts_match_plain_python(documents, rows):
    got = {r.doc_id: r for r in quality_rules.judge(documents).collect()}
    for doc_id, text, *_ in rows:
        text, r = text or "", got[doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        many = Counter(windows)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated = len({j for i, w in enumerate(windows) if many[w] > 1 for j in (i, i + 1, i + 2)})
        counts = len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated
        assert tuple(r)[1:6] == counts
        assert r.base_failed == (len(words) < 50 or 2 * repeated > len(words))
        assert not (r.base_failed and r.kept)


def test_rules_with_more_rejections_for_their_cost_come_first(spark):
    rows = spark.range(1000).selectExpr("id AS n_words")
    never, often = quality_rules.Rule("a", "n_words < 0"), quality_rules.Rule("b", "n_words > 10")
    assert quality_rules.cascade(rows, [never, often]) == [often, never]


def test_empty_tables_give_no_rows(nothing):
    tokenizer = word_tokenizer()
    assert repeated_text.without_repeats(nothing).count() == 0
    assert near_duplicates(nothing).count() == 0
    assert quality_rules.judge(nothing).count() == 0
    assert packing.pack_documents(nothing, tokenizer).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(nothing, tokenizer)).count() == 0
