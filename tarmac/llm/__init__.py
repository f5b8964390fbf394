"""Operators that prepare text corpora for training language models.

Every module holds one operator and the job that applies it to a folder of tables:

* ``quality``          n-gram language model scores with per-language thresholds
* ``rules``            ledger of rule failures, policies over it and their ablations
* ``decontamination``  finds passages of benchmark items inside documents
* ``encoding``         byte-pair encoding and decoding with reuse of repeated chunks
* ``toxicity``         classifier learnt from toxic examples and unlabelled text
* ``near_duplicates``  groups documents whose word shingles largely agree
* ``repeated_lines``   removes long lines that many documents share
* ``licences``         finds known licence texts by canonical digest
* ``token_files``      token ids in ORC files with metadata for selective reads
* ``web_archive``      WARC files: a writer and a data source that reads them
"""
