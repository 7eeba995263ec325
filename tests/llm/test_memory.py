"""Memory that Python workers keep after their tasks."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

# A process of its own, as a worker is: other tests leave memory in this one that could be used again.
WORKER = """
import pyarrow as pa
import pyarrow.compute as pc
from scrubline.llm.common import returning_memory

def held():
    lines = open("/proc/self/smaps_rollup").read().splitlines()
    return next(int(x.split()[1]) for x in lines if x.startswith("Anonymous:")) // 1024

def split(batches):
    for batch in batches:
        words = pc.ascii_split_whitespace(batch["text"])
        yield pa.record_batch([pc.list_value_length(words)], names=["n"])

def texts():
    for _ in range(4):
        yield pa.record_batch([pa.array(["some words " * 400] * 10_000)], names=["text"])

run, before = returning_memory(split), held()
assert sum(b.num_rows for b in run(texts())) == 40_000
print(held() - before)
"""


def test_a_worker_gives_the_memory_of_large_texts_back():
    root = Path(__file__).parents[2]
    done = subprocess.run([sys.executable, "-c", WORKER], cwd=root, capture_output=True, text=True, check=True)
    assert int(done.stdout) < 60
