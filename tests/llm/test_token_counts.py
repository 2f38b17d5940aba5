"""Token counts against the tokenizer library on the same vocabulary."""

import os
import random

import pytest

from camwatch.llm.token_counts import count_tokens
from tests.llm.odd import ODD_TEXTS

tokenizers = pytest.importorskip("tokenizers")


def test_counts_equal_the_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    r = random.Random(5)
    signs = "abcdeABC  \n\t'sllveé ñßあ漢\U0001F600٣½  \x1c\x85,.!?<|>0123"
    texts = [*ODD_TEXTS, "a<|endoftext|>b <|endoftext|><|endoftext|>", "don't we'll I'M   two  \n ends  ",
             *("".join(r.choice(signs) for _ in range(r.randrange(200))) for _ in range(300)),
             *(" ".join("".join(r.choice("etaoinshr") for _ in range(r.randrange(1, 15))) for _ in range(60)) for _ in range(50))]
    library = tokenizers.Tokenizer.from_file(path)
    rows = list(enumerate(texts))
    wanted = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows}
    found = count_tokens(documents(rows), path, limit=50).collect()
    assert {x.doc_id: (x.n_bytes, x.n_tokens) for x in found} == wanted
    assert all(x.over_limit == (x.n_tokens > 50) for x in found)
    assert count_tokens(documents(rows).limit(0), path).count() == 0
