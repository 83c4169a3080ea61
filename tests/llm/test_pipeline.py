"""Every document's way through all stages, on a small corpus made up for the test."""

from __future__ import annotations

import random
import uuid
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from exomelake.llm.common import tokenizer_spec
from exomelake.session import work_dir

WORDS = {
    "en": "the of and with from house water when they said light over again never river stone".split(),
    "de": "der und das mit von haus wasser wenn sie sagte licht wieder niemals fluss stein nicht".split(),
}


def test_each_document_is_kept_cut_or_dropped_for_its_reason(spark):
    rng = random.Random(4)
    story = lambda lang, n: " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "er"]) for _ in range(n))
    texts = {i: (story(lang, 120), lang) for i, lang in enumerate(rng.choices(["en", "de"], k=60))}
    passage = story("en", 30)
    texts[100] = (f"{story('en', 80)} {passage}", "en")
    texts[101] = (f"{story('en', 80)} {passage}", "en")  # loses the passage
    texts[102] = (texts[7][0], texts[7][1])  # an exact copy
    texts[103] = (texts[8][0] + " end", texts[8][1])  # a near copy
    texts[104], texts[105], texts[106] = (None, "en"), ("", "en"), ("12 345 !", "en")  # no language
    rows = [(i, text, lang, "web", len(text or ""), 0.5, "mine") for i, (text, lang) in texts.items()]
    rows.append((20, "zz " + texts[20][0], texts[20][1], "web", 3, 0.1, "mine"))  # the same id again
    folder = f"{work_dir(spark, 'pipeline-tests')}/{uuid.uuid4().hex}"
    # Two columns have the names of what stages add.
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, kept string").write.parquet(f"{folder}/documents.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, after = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert docs.columns == columns and {(r.score, r.kept) for r in docs.collect()} <= {(0.5, "mine"), (0.1, "mine")}
        after.append({r.doc_id: r.text for r in docs.collect()})
    assert after[0].keys() == texts.keys() - {104, 105, 106}
    assert after[1].keys() == after[0].keys() - {102, 103} and docs.count() == len(after[1])
    first = {}
    for i in sorted(after[1]):
        text = after[1][i].encode()
        windows = [text[at : at + 50] for at in range(len(text) - 49)]
        gone = np.zeros(len(text), bool)
        for at, window in enumerate(windows):
            if first.setdefault(window, i) != i:
                gone[at : at + 50] = True
        assert after[2][i] == bytes(np.frombuffer(text, np.uint8)[~gone]).decode()
    assert passage[:50] in after[2][100] and passage[:50] not in after[2][101]

    known, lengths = Tokenizer.from_str(tokenizer_spec(spark, "byte_bpe_50k.json").value), defaultdict(int)
    for piece in corpus_pipeline.run(spark, folder).collect():
        lengths[piece.doc_id] += piece.length
    assert lengths == {i: len(known.encode(text, add_special_tokens=False).ids) + 1 for i, text in after[2].items()}
