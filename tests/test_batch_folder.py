"""Batch files read from a folder behave like the batch-file table."""

import os
import tempfile

from estatelens.operators import batches as B
from estatelens.sources.batch_folder import read_batch_folder


def test_folder_round_trip(spark):
    root = tempfile.mkdtemp(prefix="batches-")
    # Made-up batch files: one valid, one empty, one torn.
    files = {
        "cache/Moscow/batches_load_0.txt": '[{"main_\\u0410": "x", "main_B": ["1", "2"]}]',
        "cache/Moscow/batches_load_1.txt": "[]",
        "cache/Kaluga/batches_load_0.txt": '[{"main_A": "x"',
    }
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    table = read_batch_folder(spark, root)
    assert sorted(r["path"] for r in table.collect()) == sorted(files)
    rows = B.load_flat_batches(table).collect()
    assert [(r["region"], r["page_num"], r["fields"]) for r in rows] == [
        ("Moscow", 0, {"main_А": ["x"], "main_B": ["1", "2"]})
    ]
    bad = B.quarantine(table, "flat", B.FLAT_PATH).collect()
    assert [(r["path"], r["reason"]) for r in bad] == [("cache/Kaluga/batches_load_0.txt", "unparsable")]
    done = {(r["region"], r["page_num"]) for r in B.done_pages(table, B.FLAT_PATH).collect()}
    assert done == {("Moscow", 0), ("Moscow", 1), ("Kaluga", 0)}
