"""Operations for preparing text corpora: each module is one operator over DataFrames."""
