"""Operations that prepare text for training language models.

Each module holds one operator over ordinary DataFrames: language
identification, exact, near and substring de-duplication, personal data,
repeated line chunks, URL filtering, language-model scoring, benchmark
decontamination and sequence packing.  :mod:`quietwire.llm.queries` applies
them to the ``documents``, ``pages`` and ``benchmark`` tables of a data folder.
Nothing outside this package depends on it.
"""
