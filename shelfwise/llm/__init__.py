"""Operators that turn web pages and documents into training data for language models.

| Module | Description |
| --- | --- |
| `warc` | Reads and writes pages as WARC archives |
| `html_extraction` | Extracts the main text of a page |
| `language_id` | Detects the language of a text, or marks it as undetermined |
| `licenses` | Detects licence texts and notices |
| `toxicity` | Scores toxicity, including obfuscated spellings |
| `quality` | Classifies text as prose or low-quality content |
| `jaccard_join` | Finds near-duplicate documents with an exact Jaccard similarity join |
| `decontamination` | Detects benchmark items in documents |
| `top_k` | Runs exact top-k maximum inner product search |
| `packing` | Tokenizes documents and packs them into sequences |

`queries` applies each operator to a directory of tables. The rest of the library does not depend on
this package.
"""
