"""Models trained on the ledgers: bounce risk, repayment time, shop segmentation and bounce reason labels."""
