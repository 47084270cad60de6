"""``python -m dayshare.llm QUERY DATA``: one command for each corpus query."""

from dayshare.cli import main
from dayshare.llm import queries

COMMANDS = (
    queries.quality_classifier,
    queries.language_model_scoring,
    queries.cuckoo_exact_dedup,
    queries.simhash_near_dedup,
    queries.suffix_array_dedup,
    queries.fm_substring_dedup,
    queries.bpe_round_trip,
    queries.mixture_packing,
    queries.ring_sharding,
    queries.exact_topk_search,
)

if __name__ == "__main__":
    main(
        queries={query.__name__: query for query in COMMANDS},
        purpose="Prepare a text corpus for training.",
    )
