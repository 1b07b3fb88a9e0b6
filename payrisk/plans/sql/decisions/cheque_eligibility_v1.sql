-- uses: cheque_limits_v1
SELECT bid, takeCheque FROM cheque_limits_v1
