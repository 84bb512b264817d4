"""The whole corpus pipeline over a small folder.  All texts and the credential are made up for the test."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def prose(seed, n=80):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghil") for _ in range(pick.randint(2, 7))) for _ in range(n))


def test_each_stage_takes_what_it_should(spark, tmp_path):
    clean = {doc: prose(doc) for doc in range(40)}
    item = prose(900, 30)
    texts = clean | {
        50: clean[3], 51: f"{clean[4]} end",  # copies
        52: f"{prose(52)} {item}", 53: "too short", 54: None, 55: f"{prose(55)} password=abcdefghijkl {prose(56)}",
    }
    rows = [(doc, text, "en", "web", len(text or "")) for doc, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = clean | {55: texts[55].replace("password=abcdefghijkl", "[REDACTED]")}
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {doc: zlib.crc32(np.array([*plain.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes()) for doc, text in kept.items()}
    assert sorted((row["doc_id"], row["ids_crc32"]) for row in corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(want.items())
