"""Prepare text corpora for language model training: filter, deduplicate, mix, pack and shard.

The rest of the library does not depend on this subpackage.
"""
