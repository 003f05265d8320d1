"""Token ids leave a task in parts of bounded size."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from fxlake.llm import tokens


def test_a_large_batch_is_encoded_in_parts():
    vocabulary = SimpleNamespace(_path="bytes", value={bytes([i]): i for i in range(256)})
    batch = pa.RecordBatch.from_pydict({"n": [0, 1, 2], "text": ["ab " * 200_000, None, "ab"]})
    parts = list(tokens._encode(vocabulary, "text", "ids")(iter([batch])))
    assert [part.num_rows for part in parts] == [1, 2]
    found = pa.Table.from_batches(parts).to_pydict()
    assert found["n"] == [0, 1, 2]
    assert found["ids"] == [list(b"ab " * 200_000), [], list(b"ab")]


def test_decoded_bytes_are_joined_for_each_text():
    pieces = pa.array([b"left out", b"a", b"", b"bc", b"d"], pa.binary()).slice(1)
    assert tokens._joined(pieces, np.array([0, 3, 0, 1])).to_pylist() == [b"", b"abc", b"", b"d"]
    assert tokens._joined(pieces[:0], np.array([0, 0])).to_pylist() == [b"", b""]
