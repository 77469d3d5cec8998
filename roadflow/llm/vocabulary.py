"""Load byte-level BPE vocabularies as definitions for the `tokenizers` library.

The library merges characters rather than bytes, so each byte is mapped to one printable character
(Radford et al., "Language Models are Unsupervised Multitask Learners", 2019). A definition is a JSON
string. It is loaded on the driver and sent to the executors, which need no copy of the file.
"""

import base64
import os
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

from tokenizers import Tokenizer, decoders, models, pre_tokenizers


def _build_byte_table() -> list[str]:
    """Map printable Latin-1 bytes to themselves and all other bytes to code points from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_codes)) for byte in range(256)
    ]


_BYTE_TO_CHAR = _build_byte_table()
_CHAR_TO_BYTE = {character: byte for byte, character in enumerate(_BYTE_TO_CHAR)}


def _token_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Return the final pair that forms `token` when merging by lowest rank, or more parts if unreachable.

    The token's bytes merge in the same order inside a longer word, so no other pair can form it.
    """
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        candidates = [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not candidates:
            break
        i = min(candidates)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _load_tokenizer_from_ranks(path: Path) -> Tokenizer:
    lines = (line.split() for line in path.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    splits = (_find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    merges = [
        (_token_to_unicode(parts[0]), _token_to_unicode(parts[1]))
        for parts in splits
        if len(parts) == 2
    ]
    vocab = {_token_to_unicode(token): rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


def load_vocabulary(file_name: str, folder: str | None = None) -> str:
    r"""Load a tokenizer definition from a `.tiktoken` rank file or a `tokenizers` JSON file.

    `folder` defaults to the TOKENIZER_DIR environment variable. Pre-tokenization uses the standard pattern,
    `'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`. A JSON file that splits
    differently or modifies the input text is rejected. Truncation and padding are disabled.
    """
    path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
    tokenizer = (
        _load_tokenizer_from_ranks(path)
        if path.suffix == ".tiktoken"
        else Tokenizer.from_file(str(path))
    )
    pre_tok = tokenizer.pre_tokenizer
    is_standard = (
        isinstance(pre_tok, pre_tokenizers.ByteLevel)
        and pre_tok.use_regex
        and not pre_tok.add_prefix_space
    )
    if not is_standard or tokenizer.normalizer is not None:
        raise ValueError(f"{path} is not a lossless byte-level vocabulary")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def token_bytes(definition: dict) -> dict[int, bytes]:
    """Map each token id in a parsed definition to its bytes using the inverse byte table."""
    added = {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    base_vocab = (
        (token, id_)
        for token, id_ in definition["model"]["vocab"].items()
        if id_ not in added
    )
    return {
        id_: bytes(map(_CHAR_TO_BYTE.get, token)) for token, id_ in base_vocab
    } | added
