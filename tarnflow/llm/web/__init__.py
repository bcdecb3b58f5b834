"""Web crawl preprocessing: crawl archives and URL filtering."""
