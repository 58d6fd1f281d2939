from reelmart.cli import main

main()
