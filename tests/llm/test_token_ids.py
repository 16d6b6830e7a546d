"""Token shards against ids that the tokenizer gives for whole texts."""

from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from landscore.llm.token_shards import read_token_shards, write_token_shards
from landscore.llm.tokens import tokenizer_path
from landscore.session import work_path


def test_shards_hold_the_ids_of_whole_texts(spark):
    texts = ["The house, near the river.", "", None, "Ünd SO weiter... don't ¿qué? 漢字 x_1-2 a.b", "a" * 300, "<|end|> odd",
             " \n\t ", "word " * 250_000, "$5%&  (x) 'quoted' it's."]
    docs = spark.createDataFrame([(i * 3 - 5, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    path = work_path(spark, "shards")
    write_token_shards(docs, path, tokenizer_path(), end_id=2)
    got = [tuple(r) for r in read_token_shards(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32").orderBy("doc_id").collect()]
    tokenizer, want, start = Tokenizer.from_file(tokenizer_path()), [], 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i * 3 - 5, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_no_documents_give_no_shards(spark):
    path = work_path(spark, "shards")
    write_token_shards(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_path(), end_id=2)
    assert read_token_shards(spark, path).collect() == []
