"""Test a worker's memory usage when it builds encoders repeatedly. All words are synthetic."""

import subprocess
import sys
from pathlib import Path

import pytest

from tests.llm.corpus import get_tokenizer_path

# Run in a separate process so that memory freed by other tests cannot mask a leak.
WORKER_SCRIPT = """
import itertools, mmap, pathlib, sys
from levyline.llm.text_encoder import text_encoder

definition = pathlib.Path(sys.argv[1]).read_text(encoding="utf-8")
text = " ".join(map("".join, itertools.product("jqxzvkwbfg", repeat=4)))
for _ in range(24):
    text_encoder(definition, 1)(text)
    print(int(pathlib.Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE)
"""


@pytest.mark.skipif(
    sys.platform != "linux", reason="Reads the resident memory from /proc"
)
def test_building_encoders_repeatedly_does_not_leak_memory():
    command = [
        sys.executable,
        "-c",
        WORKER_SCRIPT,
        get_tokenizer_path("word_bpe_49k.json"),
    ]
    rss_bytes = [
        *map(
            int, subprocess.check_output(command, cwd=Path(__file__).parents[2]).split()
        )
    ]
    assert min(rss_bytes[-4:]) - max(rss_bytes[:4]) < 15 << 20
