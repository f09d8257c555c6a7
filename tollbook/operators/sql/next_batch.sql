-- uses: accepted
SELECT id, lines, place FROM accepted WHERE place <= 50000
