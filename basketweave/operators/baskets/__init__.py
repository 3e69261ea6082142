"""Market basket analysis: data cleaning, basket construction, frequent itemset mining and derived results."""
