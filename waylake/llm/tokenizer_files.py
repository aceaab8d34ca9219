"""Driver-side readers for the vocabulary files of public tokenizers."""

import base64
import os
from pathlib import Path

import sentencepiece

# The meta symbol that SentencePiece uses to escape spaces.
SPACE_MARK = "▁"


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_piece_scores(path: Path | str) -> dict[str, float]:
    """Read the piece-to-score mapping from a SentencePiece model, excluding special pieces.

    The model must use byte fallback and apply no normalization other than escaping spaces.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    probe = " A  ﬁ\tＡ "
    if model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK):
        raise ValueError(f"{path} normalises text beyond marking its spaces")
    if not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError(f"{path} has no byte fallback")
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    }
