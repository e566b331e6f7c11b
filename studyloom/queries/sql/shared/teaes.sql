-- Treatment-emergent events that name their subject.
-- uses: dated_adae
SELECT * FROM dated_adae WHERE trtemfl = 'Y' AND usubjid IS NOT NULL
