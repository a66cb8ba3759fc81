"""Token alignment against the tokenizers themselves, on small made-up texts."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tenderlake.llm import token_alignment
from tenderlake.llm.token_alignment import ByteLevel, aligned_documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_LEVEL, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizer files")
SCHEMA = "doc_id long, text string, row string, links string"


def made_up_texts() -> list[str | None]:
    """Invented texts in several scripts, with special tokens as plain text, empty ones, copies and a very long one."""
    pick = random.Random(5)
    parts = ["tender", " the", "Größe", "naïve", "42,50", "  ", "\n", "\t", "合同", "договор", "🙂", "don't", "<|endoftext|>", "<s>", "▁", "\u0085", "é"]
    texts = ["".join(pick.choice(parts) + " " * pick.randint(0, 1) for _ in range(pick.randint(1, 40))) for _ in range(60)]
    return [None, "", " ", "\x00", *texts, *texts[:9], "a contract " * 30_000, " " * 30_000 + "x" + "\n" * 20_000]


@pytest.fixture(scope="module")
def sides():
    byte_level, pieces = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    byte_level.encode_special_tokens = True
    return byte_level, pieces


def expected(rows: list[tuple], sides) -> Counter:
    byte_level, pieces = sides
    letters, counts, found = token_alignment._bytes_of_letters(), Counter(), []
    piece = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    for number, text, *_ in rows:
        a, b = (byte_level.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        one, two = [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not text or not b"".join(one) == f" {text}".encode() == b"".join(two):
            found.append((number, 0, 0, [], ""))
            continue
        groups, links, held, sizes, k = [], [], [[], []], [0, 0], 0
        for i, token in zip(a, one):
            held[0].append(i)
            sizes[0] += len(token)
            while sizes[1] < sizes[0]:
                held[1].append(b[k])
                sizes[1] += len(two[k])
                k += 1
            if sizes[0] == sizes[1]:
                groups.append("|".join(",".join(map(str, h)) for h in held))
                links.append((held[0][-1], held[1][-1]))
                held = [[], []]
        counts.update(links)
        found.append((number, len(a), len(b), links, sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    return Counter((i, a, b, len(x), len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x), s) for i, a, b, x, s in found)


@pytest.mark.parametrize("frequent", [1, 200, 1 << 16])
def test_alignment_of_documents(spark, sides, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    rows = [(k % 50 or None, text, "x", None) for k, text in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert Counter(map(tuple, aligned_documents(docs, BYTE_LEVEL, PIECES).collect())) == expected(rows, sides)


def test_no_documents(spark):
    assert aligned_documents(spark.createDataFrame([], SCHEMA), BYTE_LEVEL, PIECES).count() == 0


def test_byte_level_tokens_equal_the_tokenizers(sides):
    pick, own = random.Random(6), ByteLevel(BYTE_LEVEL)
    signs = [*map(chr, [*range(0x250), *range(0x2000, 0x2070), 0x3000, 0xFEFF, 0x4E00, 0x1F600]), *" a1's" * 60]
    texts = ["".join(pick.choices(signs, k=12)) for _ in range(3000)]
    assert own.encode(texts) == [sides[0].encode(f" {t}").ids for t in texts]
