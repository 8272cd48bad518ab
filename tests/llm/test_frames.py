import subprocess
import sys

from tastemine.llm import queries
from tastemine.llm.tokenizing import TextEncoder, resolve_vocabulary_path


def test_broadcast_unpickles_when_package_is_not_importable(spark):
    encoder_broadcast = TextEncoder(
        resolve_vocabulary_path(queries.TOKENIZER), end_id=2
    ).broadcast(spark)
    script = "import pickle, sys; sys.modules['tastemine'] = None; print(pickle.load(open(sys.argv[1], 'rb')).end_id)"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script, encoder_broadcast._path], text=True
        )
        == "2\n"
    )
