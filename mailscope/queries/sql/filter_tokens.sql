-- uses: tokenize
SELECT * FROM tokenize
WHERE length(word) >= 3 AND word NOT IN (
    -- The stop words.
    SELECT unnest(regexp_extract_all('
        a an the and or but for on at to in is it of with without by from up down off over under etc
        i you we they them me him her our my your their his its am are was were be been being have has
        had do does did will would could should may might must shall can yes no so too
    ', '[a-z]+'))
)
