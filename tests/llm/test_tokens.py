import os
import random

from tokenizers import Tokenizer

from lossrun.llm.tokens import VOCABULARY, decode_tokens, encode_texts

TEXTS = [
    None,
    "",
    "Hello world's  end\n\n\t x",
    "naïve çedille 𝄞 日本語 ٣٤ ½",
    "a<|endoftext|>b <|endoftext|> <|endoftext",
    "aaaa" * 9000,
    "a b " * 20_000,
    "  \u0000 \r\n'S 's 'LL i'll",
    "reredreaderer antidisestablishmentarianism 12345.678 ***&&&%%%",
]


def test_equals_the_tokenizers_library_and_decodes(spark):
    random.seed(4)
    letters = "aeinorst lu'ABC1²3.,\n\t é日́*🙂"
    texts = TEXTS + ["".join(random.choices(letters, k=random.randint(1, 300))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    for row in decode_tokens(encode_texts(docs, "text", "tokens", "decoded"), "tokens", "back").collect():
        ids = known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.tokens == ids, repr(texts[row.doc_id])[:80]
        assert row.back == row.decoded == known.decode(ids, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_odd_ids_and_no_rows(spark):
    odd = spark.createDataFrame([([10_000_000, 64],), (None,), ([239],)], "tokens array<int>")
    assert [r.text for r in decode_tokens(odd, "tokens", "text").collect()] == ["a", "", "�"]
    assert encode_texts(spark.createDataFrame([], "text string"), "text", "tokens").count() == 0
