"""End-to-end jobs composed from the operators.

Each module holds DataFrame-to-DataFrame functions for one family of jobs,
job functions of ``(spark, data_dir)`` that read the landed tables and
return the result, and ``run_*`` functions that also write the outputs a
production run needs (counts topic, quarantine, report text).

* ``colour_counts``     -- occurrence counts of case-folded values.
* ``favourite_colours`` -- latest choice per user and member counts that retract.
* ``hero_printer``      -- enrichment of a keyed stream from a changing table.
* ``roster``            -- bulk load of the roster text file into the table log.
* ``count_topic``       -- reading the binary counts topic back.
* ``ingest``            -- landing raw logs and text files with their schemas.
"""
