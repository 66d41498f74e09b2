"""Prepare text corpora for training language models.

Web crawls: ``web_archives`` and ``main_text``. Cleaning: ``quality_rules``, ``quality_classifier``,
``simhash``, ``repeated_passages``, ``periodic_runs``, ``spelling_variants`` and
``decontamination``. Encoding: ``token_counts``, ``token_files``, ``packing`` and ``chat``.
``queries`` applies them to a directory of tables.

Nothing else in the library depends on this package.
"""
