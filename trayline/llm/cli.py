"""Corpus CLI: ``python -m trayline.llm --input DOCUMENTS --output FOLDER STEP ...``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from trayline.llm.exact_dedup import drop_exact_duplicates
from trayline.llm.jaccard import SimilarityConfig, drop_near_duplicates
from trayline.llm.mixing import MixTarget, resample_sources
from trayline.llm.quality import keep_good_documents
from trayline.llm.queries import SHARD_COUNT
from trayline.llm.recipes import (
    Step,
    cut_repeated_passages,
    redact_documents,
    run_recipe,
)
from trayline.llm.sharding import assign_shards
from trayline.llm.substring_dedup import WINDOW_WORDS
from trayline.llm.tokenizing import encode_documents
from trayline.session import build_session

# Step name -> (transform function, names of the options it accepts).
STEPS = {
    "quality": (keep_good_documents, ()),
    "exact-dedup": (drop_exact_duplicates, ()),
    "near-dedup": (drop_near_duplicates, ("similarity",)),
    "passages": (cut_repeated_passages, ("window_words",)),
    "redact": (redact_documents, ()),
    "mix": (resample_sources, ("target", "seed")),
    "shard": (assign_shards, ("shard_count", "seed")),
    "tokenize": (encode_documents, ("model_path",)),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the steps, given in execution order, and their options."""
    parser = argparse.ArgumentParser(
        prog="trayline.llm", description="Prepare a text corpus"
    )
    add = parser.add_argument
    add("steps", nargs="+", choices=STEPS, metavar="STEP", help=", ".join(STEPS))
    add("--input", required=True, help="a Parquet file or folder of documents")
    add(
        "--output",
        required=True,
        help="the folder in which each step's result is published",
    )
    add(
        "--percent",
        type=int,
        default=SimilarityConfig.percent,
        help="the similarity of near copies",
    )
    add(
        "--window-words",
        type=int,
        default=WINDOW_WORDS,
        help="the shortest repeated passage",
    )
    add(
        "--entropy",
        type=float,
        help="the entropy that the mixture should have, in bits",
    )
    add(
        "--max-epochs",
        type=float,
        default=MixTarget.max_epochs,
        help="the most uses of a source",
    )
    add(
        "--token-budget",
        type=int,
        help="the words in the mixture; by default those of its input",
    )
    add(
        "--seed",
        type=int,
        default=0,
        help="decides the mixture's draw and the shards' order",
    )
    add("--shard-count", type=int, default=SHARD_COUNT, help="the number of shards")
    add(
        "--model-path",
        help="a SentencePiece model; by default the one in TOKENIZER_DIR",
    )
    return parser


def build_selected_steps(options: argparse.Namespace) -> list[Step]:
    """Build the selected steps, passing each only the options it accepts."""
    target = MixTarget(
        entropy=options.entropy,
        max_epochs=options.max_epochs,
        token_budget=options.token_budget,
    )
    option_values = vars(options) | {
        "similarity": SimilarityConfig(options.percent),
        "target": target,
    }

    def build_step(name: str) -> Step:
        transform, option_names = STEPS[name]
        return Step(
            name, transform, {option: option_values[option] for option in option_names}
        )

    return list(map(build_step, options.steps))


def main(argv: Sequence[str] | None = None) -> int:
    """Run the steps, print each one's row count and output path, and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("trayline").setLevel(logging.INFO)
    try:
        steps = build_selected_steps(options)
        snapshot = run_recipe(build_session(), options.input, steps, options.output)
    except (ValueError, FileExistsError) as error:
        print(f"trayline.llm: {error}", file=sys.stderr)
        return 1
    for name in options.steps:
        print(f"{name}: {snapshot.notes[name]['rows']} rows in {snapshot.path(name)}")
    return 0
