"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

*Documents* are DataFrames with ``doc_id`` and ``text`` columns. Operators read only the columns they specify, so
extra columns never cause name conflicts. Operators that filter or repeat documents pass extra columns through.

* Filtering: ``quality_rules``, ``quality_model`` (with ``additive``), ``licenses`` (with ``automata``).
* Deduplication: ``line_dedup`` (with ``minhash``), ``simhash``, ``repeats`` (with ``fragments`` and ``bwt``).
* Benchmarks: ``decontamination`` (with ``postings`` and ``latent``).
* Formats: ``html_extraction`` (with ``html_pages`` and ``html_templates``), ``chat``.
* Mixing: ``mixing``.
* Shared utilities: ``documents``, ``steps``, ``words``, ``measures``, ``components``.
* ``queries`` runs each operator over a folder of tables.
"""
