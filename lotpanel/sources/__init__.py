"""Table readers with explicit schemas, and the HTML result-page extractor."""
