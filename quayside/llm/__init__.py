"""Operators that turn a loaded text corpus into training data. Not required by the loader."""

from quayside.llm.fixity import MerkleForest, audit_replicas
from quayside.llm.merge_dropout import decode_pieces, encode_pieces
from quayside.llm.near_duplicates import NearDuplicates
from quayside.llm.neighbours import nearest_neighbours
from quayside.llm.packing import assemble_sequences, cut_pieces, pack_pieces
from quayside.llm.quality_classifier import fit_quality
from quayside.llm.quality_rules import apply_quality_rules, rule_statistics
from quayside.llm.secret_scan import SecretScanner
from quayside.llm.token_store import TokenStore, write_token_store
from quayside.llm.tokens import tokenize, vocabulary_path
from quayside.llm.toxicity import fit_toxicity
from quayside.llm.warc import hash_records

__all__ = [
    "MerkleForest",
    "NearDuplicates",
    "SecretScanner",
    "TokenStore",
    "apply_quality_rules",
    "assemble_sequences",
    "audit_replicas",
    "cut_pieces",
    "decode_pieces",
    "encode_pieces",
    "fit_quality",
    "fit_toxicity",
    "hash_records",
    "nearest_neighbours",
    "pack_pieces",
    "rule_statistics",
    "tokenize",
    "vocabulary_path",
    "write_token_store",
]
