"""Tests that objects shipped to executors can be unpickled without keelbook installed."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from keelbook.llm.article_slots import article_blocks
from keelbook.llm.chat import TranscriptModel
from keelbook.llm.encoding import Encoder
from keelbook.llm.language import LanguageModel
from keelbook.llm.token_counts import WordPieceAutomaton
from keelbook.llm.vector_codes import Codebooks
from keelbook.llm.vector_index import SectionLayout
from keelbook.llm.window_sketch import CountMinSketch
from keelbook.llm.wrappers import read_page

MODEL_CLASSES = (
    LanguageModel,
    TranscriptModel,
    SectionLayout,
    Encoder,
    WordPieceAutomaton,
)
UNPICKLE_WITHOUT_LIBRARY_SCRIPT = (
    "import pickle, sys; sys.modules['keelbook'] = None; pickle.load(sys.stdin.buffer)"
)


@pytest.mark.parametrize(
    "model", [*MODEL_CLASSES, Codebooks, CountMinSketch, article_blocks, read_page]
)
def test_model_unpickles_without_library(model, tmp_path):
    command = [sys.executable, "-c", UNPICKLE_WITHOUT_LIBRARY_SCRIPT]
    subprocess.run(command, input=cloudpickle.dumps(model), cwd=tmp_path, check=True)
