import pyarrow as pa

from shoplytics.llm.tokens import row_slices


def test_slices_are_whole_and_first_give_unused_memory_back(monkeypatch):
    class Pool:
        released = 0

        def release_unused(self):
            self.released += 1

    texts, pool = [None, *["x" * 1000] * 9, "y" * 5000, ""], Pool()
    batch = pa.record_batch([texts], ["text"])
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    slices = row_slices(batch, "text", 3000)
    parts = [next(slices).column("text").to_pylist()]
    assert pool.released == 1
    parts += [part.column("text").to_pylist() for part in slices]
    assert [text for part in parts for text in part] == texts and len(parts) > 3
